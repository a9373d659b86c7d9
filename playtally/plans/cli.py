"""Command line for the whole jobs.

    python -m playtally cell-histogram INPUT OUTPUT [--overwrite] [--rejects PATH]
    python -m playtally player-summary INPUT OUTPUT
    python -m playtally player-activity INPUT OUTPUT [--win-label WIN]
    python -m playtally sender-billing INPUT OUTPUT
    python -m playtally sender-top-words INPUT OUTPUT
    python -m playtally word-count INPUT OUTPUT
    python -m playtally ranked-word-count INPUT COUNTS RANKED
    python -m playtally merged-word-ranking COUNT_FILES OUTPUT
    python -m playtally ingest-games INPUT LANDED QUARANTINE
    python -m playtally ingest-messages INPUT LANDED QUARANTINE

INPUT is a folder (or glob) of raw record files; outputs are folders of
text part files. Existing output is refused unless ``--overwrite`` is given.
Prints the accepted and rejected record counts; exits non-zero on failure.
"""

from __future__ import annotations

import argparse
import sys

from ..session import get_session
from ..sources.record_files import read_record_files
from . import jobs

SIMPLE_JOBS = {
    "cell-histogram": jobs.cell_histogram_job,
    "player-summary": jobs.player_summary_job,
    "sender-billing": jobs.sender_billing_job,
    "sender-top-words": jobs.sender_top_words_job,
    "word-count": jobs.word_count_job,
}


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="playtally", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=[*SIMPLE_JOBS, "player-activity", "ranked-word-count",
                                        "merged-word-ranking", "ingest-games", "ingest-messages"])
    parser.add_argument("paths", nargs="+", help="input path, then output path(s)")
    parser.add_argument("--overwrite", action="store_true", help="replace existing output")
    parser.add_argument("--rejects", help="folder to write rejected records to")
    parser.add_argument("--win-label", default="WON", help="status counted as a win")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    wanted = 3 if args.job in ("ranked-word-count", "ingest-games", "ingest-messages") else 2
    if len(args.paths) != wanted:
        parser.error(f"{args.job} takes {wanted} paths")
    return args


def main(argv: list[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    spark = get_session(f"playtally-{args.job}", master=args.master)
    mode = "overwrite" if args.overwrite else "errorifexists"
    if args.job == "ranked-word-count":
        source, counts, ranked = args.paths
        result = jobs.ranked_word_count_job(spark, source, counts, ranked, mode, args.rejects)
    elif args.job in ("ingest-games", "ingest-messages"):
        source, landed, quarantine = args.paths
        land = jobs.ingest_game_records_job if args.job == "ingest-games" else jobs.ingest_message_records_job
        result = land(read_record_files(spark, source), landed, quarantine, mode)
    elif args.job == "merged-word-ranking":
        source, output = args.paths
        result = jobs.merged_word_ranking_job(spark, source, output, mode)
    elif args.job == "player-activity":
        source, output = args.paths
        result = jobs.player_activity_job(spark, source, output, args.win_label, mode, args.rejects)
    else:
        source, output = args.paths
        result = SIMPLE_JOBS[args.job](spark, source, output, mode, args.rejects)
    print(f"accepted={result.accepted} rejected={result.rejected}")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
