"""A small lending dataset covering the edge cases that the input formats allow.

All data is synthetic, including the deliberately malformed CSV records.
"""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from loanloom.sources.deliveries import FEEDS
from loanloom.sources.tables_sql import DOUBLES, INTEGERS, KEYS, TEXT

EDGE_CASE_STRINGS = [
    None,
    "",
    "a",
    "A",
    " a",
    "a ",
    "Café",
    "Café",
    "a.b",
    "`x`",
    'say "so"',
    "a,b",
    "NA",
    "na",
    "${env:HOME}",
    "two\nlines",
    "cr\rand\r\ncrlf",
    "back\\",
    "it's",
    "#1",
    "0",
    "\U0001f600",
    "～",
    "İ",
    "straße",
    "STRASSE",
    "long " * 80,
]
_EDGE_CASE_INTEGERS = [
    [None, 0, 1, 5],
    [-127, 126, None],
    [0, 127],
    [-128, 3],
    [32767, 1, None],
    [2**31 - 1, 7],
    [2**63 - 1, 2**53 + 1, 0],
    [None],
]
_EDGE_CASE_DOUBLES = [
    [None, math.nan, 0.1, 2049.0, 2051.0, -0.0, 3e-8, -65503.0],
    [65504.0, 1.5, math.nan, 12345.678],
    [1e39, 2.5, None],
    [math.nan, None],
    [0.25, 1e-3, 77.7],
]
_EDGE_CASE_CSV_FIELDS = {
    "bigint": (
        ["3", "-40", "+7", "007", '"12"', "", "NA"],
        [" 1", "1.0", "9223372036854775808"],
    ),
    "double": (
        ["1.5", "-.5", "2.", "1e3", "4", "", "-nan", '"NULL"'],
        ["inf", "1d", '"1\n"', "."],
    ),
    "boolean": (["true", "FALSE", "tRue", "None"], ["yes", "1"]),
    "string": (
        ["a", "new", "", "na", " x ", '"a,b"', '"p\r\nq"', '""""', "b\\", '"#N/A"'],
        [],
    ),
}
_DATA_DICTIONARY_LINES = [
    b"table_name,column_name,description,note",
    b'bureau,amt_debt,"Owed, in \xa3 and ""cents""",',
    b"bureau,amt_debt,Said again,twice",
    b"",
    b"bureau,amt_limit,NA, caf\xe9 \x85",
    b"Bureau,amt_debt,Wrong case,",
    b"gone,old,No such table,n/a",
    b",nameless,No table,",
]


def build_tables(seed: int = 0) -> dict[str, pa.Table]:
    """Build skewed tables where one applicant, credit and loan each account for a third of the rows."""
    rng = random.Random(seed)
    train_ids = [-7, *range(1, 60)]
    test_ids = list(range(60, 75))
    loan_ids = list(range(100, 190))
    credit_ids = [5_000_000_000 + n for n in range(50)]

    def sample_skewed_keys(keys: list, n_rows: int) -> list:
        return [
            keys[1] if rng.random() < 1 / 3 else rng.choice(keys) for _ in range(n_rows)
        ]

    def sample_applicant_ids(n_rows: int) -> list:
        return sample_skewed_keys(
            [*train_ids[:45], *test_ids[:10], 999, None, None], n_rows
        )

    def build_table(table_name: str, *key_columns: list) -> pa.Table:
        n_rows = len(key_columns[0])
        columns = {"file_pos": pa.array(rng.sample(range(10**11), n_rows))}
        columns |= {
            name: pa.array(ids, pa.int64())
            for name, ids in zip(KEYS[table_name], key_columns)
        }
        for name in TEXT[table_name]:
            values = EDGE_CASE_STRINGS[:4] + rng.sample(EDGE_CASE_STRINGS, 4)
            columns[name] = pa.array(rng.choices(values, k=n_rows))
        for name in INTEGERS[table_name]:
            columns[name] = pa.array(
                rng.choices(rng.choice(_EDGE_CASE_INTEGERS), k=n_rows), "int64"
            )
        for name in DOUBLES[table_name]:
            columns[name] = pa.array(
                rng.choices(rng.choice(_EDGE_CASE_DOUBLES), k=n_rows), "double"
            )
        table = pa.table(columns)
        if table_name in ("application_train", "previous_application"):
            table = table.select([1, 0, *range(2, len(columns))])
        return table

    def build_loan_history(table_name: str, n_rows: int) -> pa.Table:
        return build_table(
            table_name,
            sample_skewed_keys([*loan_ids[:40], 777], n_rows),
            sample_applicant_ids(n_rows),
        )

    submission_ids = [*test_ids[1:], 998]
    return {
        "application_train": build_table(
            "application_train",
            train_ids,
            rng.choices([0, 0, 0, 1, 1, None, 2], k=len(train_ids)),
        ),
        "application_test": build_table("application_train", test_ids),
        "sample_submission": pa.table(
            {
                "sk_id_curr": submission_ids,
                "file_pos": submission_ids,
                "target": [0.5] * len(submission_ids),
            }
        ),
        "bureau": build_table(
            "bureau", sample_skewed_keys(credit_ids, 40), sample_applicant_ids(40)
        ),
        "bureau_balance": build_table(
            "bureau_balance", sample_skewed_keys([*credit_ids[:30], 4], 45)
        ),
        "previous_application": build_table(
            "previous_application", loan_ids, sample_applicant_ids(len(loan_ids))
        ),
        "pos_cash": build_loan_history("pos_cash", 45),
        "credit_card": build_loan_history("credit_card", 24),
        "installments": build_loan_history("installments", 100),
        "csv_files": _build_deliveries(
            rng, credit_ids + [1, 2, 3], sample_applicant_ids
        ),
        "column_descriptions": pa.table(
            {
                "line_no": [5 + 2 * n for n in range(len(_DATA_DICTIONARY_LINES))],
                "raw_line": _DATA_DICTIONARY_LINES,
            }
        ).sort_by([("line_no", "descending")]),
    }


def _build_deliveries(
    rng: random.Random, ids: list[int], sample_applicant_ids
) -> pa.Table:
    def build_record(feed) -> str:
        field_types = list(feed.fields.values())
        fields = [
            rng.choice(_EDGE_CASE_CSV_FIELDS[field_type][0])
            for field_type in field_types
        ]
        fields[:2] = str(rng.choice(ids)), str(sample_applicant_ids(1)[0])
        field_index = rng.randrange(len(fields))
        corruption_draw = rng.random()
        if corruption_draw < 0.2:
            fields[field_index] = rng.choice(
                _EDGE_CASE_CSV_FIELDS[field_types[field_index]][1] or ["x,y"]
            )
        elif corruption_draw < 0.25:
            fields[0] = "N/A"
        elif corruption_draw < 0.3:
            del fields[field_index:]
        return ",".join(fields)

    files = []
    for file_id in range(1, 17):
        feed, line_end = FEEDS[file_id % 2], rng.choice(["\n", "\r\n"])
        lines = [
            ",".join(feed.fields),
            *(build_record(feed) for _ in range(file_id // 2)),
        ]
        content = line_end.join(lines) + line_end * rng.randrange(3)
        files.append(
            {
                "file_id": file_id,
                "feed": feed.name,
                "file_name": f"{file_id}.csv",
                "received_at": datetime(2031, 3, 1) + timedelta(days=rng.randrange(4)),
                "content": b"" if file_id == 2 else content.encode(),
            }
        )
    return pa.Table.from_pylist([*files, files[-1], files[-2], files[-1]])


def write_tables(folder: Path, tables: dict[str, pa.Table]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)
