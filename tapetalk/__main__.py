"""Entry point for `python -m tapetalk` and `spark-submit`."""

from tapetalk.cli import main

if __name__ == "__main__":
    main()
