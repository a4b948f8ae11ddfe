"""Command line for the extract job, for ``spark-submit`` or plain ``python``.

    python -m cardflow --clients_csv in/clients --financial_csv in/financial \
        --list_countries Poland France --output client_data
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import SparkConf
from pyspark.sql import SparkSession

from cardflow.plans.extract import run_extract_job


def main(argv: Sequence[str] | None = None) -> None:
    """Command line: ``python -m cardflow --clients_csv ... --output ...``."""
    import argparse

    parser = argparse.ArgumentParser(description="Export the card accounts of clients in chosen countries")
    parser.add_argument("--clients_csv", nargs="+", required=True, help="client CSV files or folders")
    parser.add_argument("--financial_csv", nargs="+", required=True, help="financial CSV files or folders")
    parser.add_argument("--list_countries", nargs="+", required=True, help="country terms")
    parser.add_argument("--output", default="client_data", help="output folder, replaced as a whole")
    parser.add_argument("--regex", action="store_true", help="treat the terms as regular expressions")
    parser.add_argument("--preview", type=int, default=0, help="rows to print after writing")
    args = parser.parse_args(argv)
    conf = SparkConf()
    # A batch job needs no web page; a caller who wants one passes --conf spark.ui.enabled=true.
    if not conf.contains("spark.ui.enabled"):
        conf.set("spark.ui.enabled", "false")
    spark = SparkSession.builder.appName("client-accounts-extract").config(conf=conf).getOrCreate()
    run_extract_job(
        spark,
        args.clients_csv,
        args.financial_csv,
        args.output,
        args.list_countries,
        regex=args.regex,
        preview_rows=args.preview,
    )




if __name__ == "__main__":
    main()
