"""CLI entry point for `python -m tallyflow` and `spark-submit`."""

from tallyflow.cli import main

if __name__ == "__main__":
    main()
