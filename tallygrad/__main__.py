"""Entry point for `python -m tallygrad` and spark-submit."""

from tallygrad.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
