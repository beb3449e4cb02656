"""CLI entry point: ``python -m fxtally``, or ``spark-submit`` with the package's ``__main__.py``.

Commands raise on failure, so the process exits with a non-zero code that a scheduler can act on.
"""

import argparse
import logging
from collections.abc import Sequence

from fxtally.cli import batch, plans, streams


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="fxtally", description="Transaction and exchange-rate analytics."
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for module in (batch, streams, plans):
        module.add_commands(subparsers)
    arguments = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("fxtally").setLevel(logging.INFO)
    arguments.command(arguments)
