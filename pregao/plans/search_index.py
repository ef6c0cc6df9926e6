"""A stored search index of the security master that grows with new quotes.

A dataset keeps the master with its merge state and, under ``search_index``, the short substrings
(grams) by which searches find an ISIN. New quotes change few securities: their rows of the master
are merged again, and only grams that the index lacks are appended. Histories only grow, so no
entry is ever taken back, and loading the same files twice adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from pregao.operators.batch_search import batch_asset_search, gram_index
from pregao.operators.joins import join_small
from pregao.operators.master import master_state, publish, refresh_master_state
from pregao.plans import incremental as inc
from pregao.plans import tables as tb
from pregao.plans.ingest import text_quote_rows
from pregao.plans.store import TableStore
from pregao.session import materialize

SEARCH_INDEX = "search_index"


def _index(dataset: str, like: DataFrame) -> TableStore:
    return TableStore(like.sparkSession, tb.table_path(dataset, SEARCH_INDEX))


def build(quotes: DataFrame, dataset: str) -> None:
    """Store the master of ``quotes`` and its index."""
    inc.write_master_state(master_state(quotes), dataset)
    grams = gram_index(publish(inc.read_master_state(quotes.sparkSession, dataset)))
    _index(dataset, quotes).replace(grams.sortWithinPartitions("gram"))


def extend(quote_lines: DataFrame, dataset: str) -> None:
    """Add the quotes of raw daily files to the stored master and index.

    New grams are compared with the entries of the same securities only, not with the whole index.
    """
    rows = text_quote_rows(quote_lines)
    inc.write_master_state(refresh_master_state(inc.read_master_state(rows.sparkSession, dataset), rows), dataset)
    index, changed = _index(dataset, rows), materialize(rows.select("CODISI").where("CODISI is not null").distinct())
    master = publish(inc.read_master_state(rows.sparkSession, dataset))
    known = join_small(index.read(), changed, "CODISI", "left_semi")
    missing = gram_index(join_small(master, changed, "CODISI", "left_semi")).join(known, ["CODISI", "gram"], "left_anti")
    index.append(missing.sortWithinPartitions("gram"))


def answer(requests: DataFrame, dataset: str) -> DataFrame:
    """Every stored search request run against the index: ``search_id, CODISI, ULTIMO_TICKER, rank``."""
    master = publish(inc.read_master_state(requests.sparkSession, dataset))
    return batch_asset_search(requests, master, _index(dataset, requests).read())
