"""Entry point for `python -m permitlake` and `spark-submit`."""

from permitlake.cli import main

if __name__ == "__main__":
    main()
