"""Entry point for `python -m assaylake` and for `spark-submit`."""

from assaylake.cli import main

if __name__ == "__main__":
    main()
