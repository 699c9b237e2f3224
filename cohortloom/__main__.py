"""Entry point for `python -m cohortloom` and `spark-submit`."""

from cohortloom.cli import main

if __name__ == "__main__":
    main()
