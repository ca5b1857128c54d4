"""Command line for the word count jobs, for use with spark-submit.

    spark-submit wordmill/cli.py word-count --input DIR --output DIR [--replace]
    spark-submit wordmill/cli.py tree-word-count --input ROOT --output DIR
    spark-submit wordmill/cli.py tweet-word-count --input ROOT --output DIR

Both paths are required.  A path that no option gives is taken from the environment
variable ``input`` or ``output``; without one, the usage is printed.  An existing
output is refused unless ``--replace`` is given, the input is never overwritten, and
any failure ends the process with a non-zero status.
"""

from __future__ import annotations

import argparse
import os
import sys


def parse_args(argv):
    p = argparse.ArgumentParser(prog="wordmill")
    p.add_argument("job", choices=["word-count", "tree-word-count", "tweet-word-count"])
    for name in ("input", "output"):
        p.add_argument(f"--{name}", f"-{name}", default=os.environ.get(name), metavar="DIR",
                       help=f"{name} folder; default: the environment variable {name}")
    p.add_argument("--replace", action="store_true", help="replace an existing output")
    args = p.parse_args(argv)
    missing = [name for name in ("input", "output") if not getattr(args, name)]
    if missing:
        p.print_help(sys.stderr)
        p.exit(2, f"\nmissing path: {', '.join(missing)}\n")
    return args


def main(argv=None, spark=None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    # Started as a script, this file is not part of a package yet.
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    if root not in sys.path:
        sys.path.insert(0, root)
    from wordmill.plans import jobs
    from wordmill.session import build_session

    spark = spark or build_session(app_name=f"wordmill-{args.job}")
    run = {"word-count": jobs.run_word_count, "tree-word-count": jobs.run_tree_word_count,
           "tweet-word-count": jobs.run_tweet_tree_word_count}[args.job]
    try:
        run(spark, args.input, args.output, "overwrite" if args.replace else "errorifexists")
    except Exception as exc:
        print(f"wordmill {args.job} failed: {exc}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
