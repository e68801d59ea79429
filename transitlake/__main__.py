"""Entry point for `python -m transitlake` and `spark-submit`."""

from transitlake.cli import main

if __name__ == "__main__":
    main()
