"""Helpers for building small test corpora. All words and texts are synthetic."""

import random
import re

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMN_NAMES = (
    "row data node document size group shard slot words seed score grade count".split()
)

_SYLLABLES = "ka lo mi ne su ta vé ri on pa ül de".split()


def generate_text(rng: random.Random, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_words(rng: random.Random, text: str, positions) -> str:
    """Return ``text`` with the words at ``positions`` replaced by random tokens."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"x{rng.getrandbits(40):x}"
    return " ".join(words)


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_rows(long_text_length: int = 30_000) -> list[tuple]:
    """Return (id, text) rows with nulls, blanks, duplicates, control characters and long texts."""
    rng = random.Random(0)
    duplicate_text = generate_text(rng, 40)
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\r\n"),
        (-4, "one"),
        (-5, "ONE"),
        (-6, "nul\0byte İ K   😀 Éa éa"),
        (-7, duplicate_text),
        (-7, duplicate_text),
        (-7, generate_text(rng, 40)),
        (-8, generate_text(rng, long_text_length)),
        (-9, "z" * long_text_length),
        (None, generate_text(rng, 40)),
        (None, None),
    ]


def documents(spark, rows, clashing: bool = False):
    """Create a documents DataFrame from (id, text) or (id, text, source) tuples.

    If ``clashing`` is true, add columns whose names collide with those the operators use.
    """
    extra_columns = CONFLICTING_COLUMN_NAMES if clashing else []
    records = [
        (
            doc_id,
            text,
            None,
            *(source or [None]),
            text and len(text) or None,
            *extra_columns,
        )
        for doc_id, text, *source in rows
    ]
    return spark.createDataFrame(
        records,
        ", ".join([DOCUMENTS_SCHEMA, *(f"`{name}` string" for name in extra_columns)]),
    )


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def uses_python_udf(df) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("EvalPython|InPandas|InArrow", plan))
