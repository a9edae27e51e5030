"""Synthetic purchase rows with numbered IDs."""

from tests.tables import at


def sales(id_numbers, amount: float, loaded_at: str) -> list[tuple]:
    received_at = at("2024-01-10 10:30")
    return [
        (f"p{n}", received_at, None, amount, 1000, "A", at(loaded_at))
        for n in id_numbers
    ]


FIRST_BATCH = sales(range(300), 1.0, "2024-01-11") + sales([0], 2.0, "2024-01-12")
SECOND_BATCH = sales(range(299, 600), 3.0, "2024-01-13")
