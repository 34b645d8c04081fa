"""Entry point. Run a job with `python -m songmart`, or pass this file to `spark-submit`."""

from songmart.cli import main

if __name__ == "__main__":
    main()
