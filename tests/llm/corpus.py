"""Small synthetic corpora for tests."""

import random

import pyarrow.parquet as pq

from tests.support import data_folder

SYLLABLES = {
    "aa": "ka ri to mu sen ya no hi".split(),
    "bb": "eau qui lè ment ou vé ça ier".split(),
    "cc": "да ни ост про жи ель ку вы".split(),
}

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "content text_hash row_key row repeat range run key size payload fingerprint label kept start "
    "copies bucket overlap earlier spans shard slot group ids prediction language score"
).split()


def generate_text(seed: int, n_words: int, language: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def build_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return documents with nulls, blanks, duplicate rows and IDs, ties, unusual characters and very long texts."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\n\x0b\x0c\r "),
        (None, None),
        (None, generate_text(900, 80)),
        (None, generate_text(901, 80)),
        (903, generate_text(901, 80)),
        (904, generate_text(902, 90)),
        (904, generate_text(902, 90)),
        (904, generate_text(903, 70, "bb")),
        (-5, "One"),
        (2**62, "one"),
        (
            905,
            "\ufeffÀ\u00a0 b\u2003 \x00 ΣΟΦΟΣ İ e\u0301 \u0301 😀 你好。 \u3000 x\x85 \n\n y's",
        ),
        (906, "12 345 !!! ..."),
        (907, generate_text(904, 40_000, "cc")),
        (908, "ab" * 20_000),
    ]


def load_fixture_rows(
    scale: str, *columns: str, table: str = "documents"
) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{data_folder(scale)}/{table}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))
