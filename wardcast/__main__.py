"""Run a job: ``python -m wardcast <job> <data_dir> [options]``."""

from wardcast.cli import main

if __name__ == "__main__":
    main()
