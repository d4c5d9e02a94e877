"""Entry point for ``python -m backglance`` and ``spark-submit``."""

from backglance.jobs.command_line import main

if __name__ == "__main__":
    main()
