"""Run a job with ``python -m tablesmith``, or pass this file to spark-submit."""

from tablesmith.cli import main

if __name__ == "__main__":
    main()
