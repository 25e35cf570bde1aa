"""CLI entry point. Run ``python -m doorstep`` or pass this file to ``spark-submit``."""

import logging

from doorstep.cli import main

if __name__ == "__main__":
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("doorstep").setLevel(logging.INFO)
    main()
