"""Entry point for `python -m linewatch` and for `spark-submit`."""

from linewatch.cli import main

if __name__ == "__main__":
    main()
