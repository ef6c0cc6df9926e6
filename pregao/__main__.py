"""Command line: build, load and query a quote dataset.

    python -m pregao build --archives /landing/archives --dataset /warehouse/quotes
    python -m pregao load --daily /landing/daily --dataset /warehouse/quotes --refresh-master
    python -m pregao quotes --dataset /warehouse/quotes --tickers PETR4 VALE3 --start 2023-01-01
    python -m pregao search --dataset /warehouse/quotes --query gerdau

On a cluster, ship the package (``--py-files pregao.zip``) and submit this
file: ``spark-submit --py-files pregao.zip pregao/__main__.py build ...``.
Query results are shown, or written as CSV with ``--out``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="pregao", description=__doc__.split("\n")[0])
    p.add_argument("--master", default=None, help="Spark master, e.g. local[*]; default: from spark-submit")
    sub = p.add_subparsers(dest="command", required=True)

    b = sub.add_parser("build", help="full build from a folder of zip archives")
    b.add_argument("--archives", required=True)
    b.add_argument("--dataset", required=True)

    ld = sub.add_parser("load", help="load daily text files not yet loaded (ledger-tracked)")
    ld.add_argument("--daily", required=True)
    ld.add_argument("--dataset", required=True)
    ld.add_argument("--refresh-master", action="store_true", help="refresh the stored master from the new rows")

    c = sub.add_parser("compact", help="rewrite the stored quotes into few sorted files per year")
    c.add_argument("--dataset", required=True)

    q = sub.add_parser("quotes", help="quote query")
    q.add_argument("--dataset", required=True)
    q.add_argument("--tickers", nargs="*")
    q.add_argument("--entity")
    q.add_argument("--isin", nargs="*")
    q.add_argument("--codbdi", nargs="*")
    q.add_argument("--tpmerc", nargs="*")
    q.add_argument("--asset-class")
    q.add_argument("--root")
    q.add_argument("--spec", nargs="*")
    q.add_argument("--start")
    q.add_argument("--end")
    q.add_argument("--expiry-min")
    q.add_argument("--expiry-max")
    q.add_argument("--columns", nargs="*")
    q.add_argument("--out")

    s = sub.add_parser("search", help="asset search")
    s.add_argument("--dataset", required=True)
    s.add_argument("--query", required=True)
    s.add_argument("--first", action="store_true", help="only the first match")
    s.add_argument("--regex", action="store_true", help="treat the query as a regular expression")
    s.add_argument("--out")
    return p


def _emit(df: DataFrame, out: str | None) -> None:
    if out:
        from pregao.plans.tables import export_csv

        print(export_csv(df, out))
    else:
        df.show(50, truncate=False)


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    from pregao.plans.build import QuoteCatalog, full_build
    from pregao.session import build_session

    spark = build_session(args.master)
    if args.command == "build":
        from pregao.sources.archives import list_archives

        result = full_build(spark, list_archives(spark, args.archives), args.dataset)
        print(result)
    elif args.command == "load":
        from pregao.plans import incremental as inc
        from pregao.plans.build import complete_dataset
        from pregao.plans.store import TableStore
        from pregao.plans.tables import MASTER, table_path
        from pregao.sources.text_files import read_text_files

        rows = inc.incremental_ingest(spark, read_text_files(spark, args.daily), args.dataset)
        if args.refresh_master or not TableStore(spark, table_path(args.dataset, MASTER)).is_table():
            complete_dataset(spark, args.dataset)
        print(f"loaded {rows.count()} rows")
    elif args.command == "compact":
        from pregao.plans.tables import QUOTES, compact_quotes, table_path

        print(compact_quotes(spark, table_path(args.dataset, QUOTES)))
    elif args.command == "quotes":
        cat = QuoteCatalog(spark, args.dataset)
        df = cat.get_quotes(
            tickers=args.tickers,
            entity=args.entity,
            codisi=args.isin,
            codbdi=args.codbdi,
            tpmerc=args.tpmerc,
            asset_class=args.asset_class,
            ticker_root=args.root,
            especificacao=args.spec,
            start_date=args.start,
            end_date=args.end,
            vencimento_min=args.expiry_min,
            vencimento_max=args.expiry_max,
            columns=args.columns,
        )
        _emit(df, args.out)
    elif args.command == "search":
        cat = QuoteCatalog(spark, args.dataset)
        found = cat.asset_info(args.query, args.regex) if args.first else cat.find_assets(args.query, args.regex)
        _emit(found, args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
