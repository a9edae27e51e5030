"""Command line: ``python -m reachline.llm JOB DATA_DIR [options]``."""

from reachline.__main__ import main

if __name__ == "__main__":
    main(packages=["llm"])
