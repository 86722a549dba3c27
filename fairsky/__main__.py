"""CLI entry point for `python -m fairsky`."""

import sys

from fairsky.cli import main

sys.exit(main())
