"""Commands for listing and running the built-in plans."""

import inspect
from argparse import Namespace

from fxtally.cli.common import add_command, add_key_value_option, parameters, session
from fxtally.plans.catalog import PLANS, warehouse_report


def add_commands(subparsers) -> None:
    plan = add_command(subparsers, "plan", _run_plan)
    plan.add_argument("name", choices=PLANS, metavar="NAME")
    source_group = plan.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--data", help="holds the raw tables as <name>.parquet")
    source_group.add_argument(
        "--warehouse",
        help="the folder that etl wrote, to report from its cleaned tables",
    )
    plan.add_argument(
        "--save",
        metavar="PATH",
        help="write the result as Parquet instead of showing it",
    )
    add_key_value_option(
        plan, "--set", "a parameter of the plan, as JSON or plain text"
    )

    add_command(subparsers, "plans", _list_plans)


def _run_plan(arguments: Namespace) -> None:
    """Run a plan on a folder of raw Parquet tables, or on a loaded warehouse."""
    spark = session(arguments)
    plan_kwargs = parameters(arguments.set)
    if arguments.warehouse:
        result = warehouse_report(
            spark, arguments.warehouse, arguments.name, **plan_kwargs
        )
    else:
        result = PLANS[arguments.name](spark, arguments.data, **plan_kwargs)
    if arguments.save:
        result.write.parquet(arguments.save)
    else:
        result.show()


def _list_plans(arguments: Namespace) -> None:
    """List the plans with their parameters."""
    for name, plan in PLANS.items():
        optional_params = list(inspect.signature(plan).parameters.values())[2:]
        defaults = ", ".join(
            f"{param.name}={param.default}" for param in optional_params
        )
        print(f"{name}({defaults})\n    {inspect.getdoc(plan).splitlines()[0]}")
