"""CLI entry point: ``python -m wardline.llm JOB DATA_DIR [options]``."""

from wardline.cli import main
from wardline.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
