"""CLI entry point. Run ``python -m labelmill --help``, or pass this file to spark-submit."""

from labelmill.cli import main

if __name__ == "__main__":
    main()
