"""Entry point for `python -m schoolmark` and for `spark-submit`."""

from schoolmark.cli import main

if __name__ == "__main__":
    main()
