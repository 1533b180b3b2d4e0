"""Entry point for `python -m statlas` and `spark-submit`."""

from statlas.cli import main

if __name__ == "__main__":
    main()
