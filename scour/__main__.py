"""Command line: run a report or a whole job with paths as arguments.

    python -m scour list
    python -m scour run city_capacity --tables /data/lines --output /data/out/capacity --format tsv
    python -m scour write hotels --tables /data/lines --output /data/out/hotels
    python -m scour load /data/exports --table /data/lines/hotel_export_lines.parquet
    python -m scour load /data/exports --table /data/lines/hotel_export_lines.parquet --record /data/loaded/hotel_exports
    python -m scour run city_capacity --text hotel_export_lines=/data/exports --output /data/out/capacity

With spark-submit, pass the module file:
``spark-submit --py-files scour.zip scour/__main__.py run ...``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from scour.plans import (benefits, hotels, input_checks, posting_keys, posting_reports, posting_spans, posting_table, postings,
                         results, salary_model, skills)
from scour.session import build_session, new_work_path
from scour.sources.delimited import write_delimited
from scour.sources.lines import table_path
from scour.sources.text_files import add_text_files, load_text_files

_MODULES = (postings, results, hotels, skills, posting_reports, posting_table, posting_spans, posting_keys, benefits, salary_model,
            input_checks)
_WRITERS = {"postings": postings.write_outputs, "results": results.write_outputs, "hotels": hotels.write_outputs,
            "skills": skills.write_outputs}


def reports() -> dict:
    """Every report function ``name(spark, root)`` of the plan modules, by name."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            if ([p.name for p in params[:2]] == ["spark", "root"]
                    and all(p.default is not inspect.Parameter.empty for p in params[2:])):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="scour")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports")
    run = sub.add_parser("run", help="compute one report and write it")
    run.add_argument("name")
    source = run.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables", help="folder with one <table>.parquet per line table")
    source.add_argument("--text", action="append", metavar="TABLE=PATH",
                        help="text files to take as that line table; may be repeated")
    run.add_argument("--output", required=True)
    run.add_argument("--format", choices=["parquet", "csv", "tsv", "pipe"], default="parquet")
    run.add_argument("--single-file", action="store_true", help="one output file (small results only)")
    run.add_argument("--strict", action="store_true",
                     help="fail at bad input instead of leaving it out (jobs of strict_run_check)")
    load = sub.add_parser("load", help="write the lines of text files as a new line table")
    load.add_argument("path", help="file, folder or pattern")
    load.add_argument("--table", required=True)
    load.add_argument("--batch", type=int, default=0)
    load.add_argument("--record", help="add to an existing table what it lacks; this table keeps the files loaded")
    write = sub.add_parser("write", help="write a job's outputs: rows, quarantine, audit, reports")
    write.add_argument("job", choices=sorted(_WRITERS))
    write.add_argument("--tables", required=True)
    write.add_argument("--output", required=True)
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(reports())))
        return 0
    spark = build_session(app_name=f"scour {args.command}")
    if args.command == "write":
        _WRITERS[args.job](spark, args.tables, args.output)
        return 0
    if args.command == "load":
        if args.record:
            add_text_files(spark, args.path, args.table, args.record, args.batch)
        else:
            load_text_files(spark, args.path, args.table, args.batch)
        return 0
    tables = args.tables or new_work_path(spark, "lines")
    for name, path in (text.split("=", 1) for text in args.text or []):
        load_text_files(spark, path, table_path(tables, name))
    df = reports()[args.name](spark, tables, **({"strict": True} if args.strict else {}))
    if args.format == "parquet":
        (df.repartition(1) if args.single_file else df).write.parquet(args.output)
    else:
        sep = {"csv": ",", "tsv": "\t", "pipe": "|"}[args.format]
        write_delimited(df, args.output, sep=sep, single_file=args.single_file)
    return 0


if __name__ == "__main__":
    sys.exit(main())
