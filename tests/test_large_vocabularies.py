"""Long-format results support any number of categories; only wide tables limit cardinality."""

import pyarrow as pa
import pytest

from loanloom.errors import TooManyCategoriesError
from loanloom.jobs import default_settings
from loanloom.operators import vocabulary
from loanloom.plans import encodings, summaries
from loanloom.sources.tables import read_table
from loanloom.streaming.features import stream_bureau_status_features
from tests.awkward_tables import write_tables
from tests.support import rows

N_VALUES = vocabulary.MAX_INDICATORS + 1


@pytest.fixture
def folder(tmp_path) -> str:
    """Write input tables where credit 1 has every status once and credit 2 has only the first."""
    balances = {
        "file_pos": range(N_VALUES + 1),
        "sk_id_bureau": [1] * N_VALUES + [2],
        "months_balance": [0] * (N_VALUES + 1),
        "status": [f"s{n % N_VALUES}" for n in range(N_VALUES + 1)],
    }
    credits = dict.fromkeys(
        ["credit_active", "credit_currency", "credit_type"], ["A", "A"]
    )
    credits |= {"sk_id_bureau": [1, 2], "sk_id_curr": [1, 2]}
    return write_tables(
        tmp_path, {"bureau_balance": pa.table(balances), "bureau": pa.table(credits)}
    )


@pytest.mark.parametrize("page_bytes", [vocabulary.VOCABULARY_PAGE_BYTES, 20_000])
def test_all_categories_present_with_broadcast_or_join(
    spark, folder, monkeypatch, page_bytes
):
    monkeypatch.setattr(vocabulary, "VOCABULARY_PAGE_BYTES", page_bytes)
    expected = [(1, 1 / N_VALUES, N_VALUES), (2, 0, N_VALUES - 1), (2, 1, 1)]
    shares_df = summaries.category_shares(
        spark, folder, "bureau_balance", "sk_id_bureau", "status"
    )
    assert rows(shares_df.groupBy("sk_id_bureau", "share").count()) == expected
    streamed_df = stream_bureau_status_features(spark, folder)
    assert rows(streamed_df.groupBy("sk_id_curr", "mean_share").count()) == expected
    indicators_df = encodings.one_hot(spark, folder).filter("file_pos = 7")
    assert indicators_df.count() == N_VALUES
    assert rows(indicators_df.filter("value = 1")) == [
        (7, 1, "bureau_bal_status__s7", 1)
    ]


def test_wide_table_category_limit_is_configurable(spark, folder):
    balances_df = read_table(spark, folder, "bureau_balance")
    with pytest.raises(TooManyCategoriesError, match=vocabulary.MAX_INDICATORS_SETTING):
        vocabulary.fit_categories(balances_df, ["status"])
    with default_settings(spark, {vocabulary.MAX_INDICATORS_SETTING: str(N_VALUES)}):
        assert (
            len(vocabulary.fit_categories(balances_df, ["status"])["status"])
            == N_VALUES
        )
