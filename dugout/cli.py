"""The command line: publish and look after a site, run any one job, or list the jobs."""

import argparse
import inspect
from collections import Counter
from collections.abc import Sequence
from dataclasses import fields
from itertools import groupby

from pyspark.sql import functions as F

from dugout.jobs import JOBS, subject, writes_files
from dugout.plans.publish.arrivals import refresh_changed_leagues
from dugout.plans.publish.bundle import bundle_league
from dugout.plans.publish.refresh import landed_fetches, refresh_site
from dugout.plans.publish.sync import sync_site
from dugout.plans.publish.tables import Options
from dugout.rules import LEAGUE_KEY
from dugout.session import build_session
from dugout.sinks.audit import audit_site, repair_site
from dugout.sinks.site import Site
from dugout.sources.landing import LAYOUTS


def _list(_: argparse.Namespace) -> int:
    lines = []
    for heading, jobs in groupby(JOBS.values(), subject):
        lines.append(f"{heading}:")
        lines += [
            f"  {job.__name__:28}{inspect.getdoc(job).splitlines()[0]}" for job in jobs
        ]
    print("\n".join(lines))
    return 0


def _run(args: argparse.Namespace) -> int:
    job_kwargs = {"out_dir": args.out} if args.out else {}
    result_df = JOBS[args.job](build_session(args.master), args.data, **job_kwargs)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show()
    return 0


def _refresh(args: argparse.Namespace) -> int:
    options = Options(
        **{field.name: getattr(args, field.name) for field in fields(Options)}
    )
    fetches = landed_fetches(
        build_session(args.master), args.landing, args.league_ids, args.layout
    )
    if args.arrivals:
        report = refresh_changed_leagues(fetches, args.out, options, args.publish)
    else:
        report = args.publish(fetches, args.out, options, args.force)
    counts = Counter(
        dict(report.groupBy("action").agg(F.count_distinct(*LEAGUE_KEY)).collect())
    )
    n_failed = counts.pop("failed", 0)
    n_unchanged = counts["kept"]
    print(
        f"Leagues published: {counts.total()}. Failed: {n_failed}. Unchanged: {n_unchanged}."
    )
    print(f"The report is in {args.out}/report.")
    return 0 if counts and not n_failed else 1


def _dead(args: argparse.Namespace) -> int:
    site = Site(build_session(args.master), args.out)
    if args.files:
        paths = site.dead_files().select("path")
    else:
        dead_versions = site.versions().filter("state = 'dead'")
        paths = dead_versions.select(
            F.concat(F.lit(f"{site.root}versions/"), "version")
        )
    for (path,) in paths.toLocalIterator():
        print(path)
    return 0


def _audit(args: argparse.Namespace) -> int:
    site = Site(build_session(args.master), args.out)
    failures = audit_site(site).filter("finding != 'intact'")
    for finding, path in failures.select("finding", "path").toLocalIterator():
        print(finding, path)
    if failures.isEmpty():
        return 0
    if args.repair:
        repair_site(site, failures)
    return 1


def _bundle(args: argparse.Namespace) -> int:
    bundle_league(
        build_session(args.master), args.out, args.season, args.league_id, args.target
    )
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="dugout", description=__doc__)
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    commands = parser.add_subparsers(dest="command", required=True)

    commands.add_parser("list", help="list the jobs").set_defaults(action=_list)

    run = commands.add_parser("run", help="run one job over a folder of stored tables")
    run.set_defaults(action=_run)
    run.add_argument("job", help="a name from 'dugout list'")
    run.add_argument("data", help="folder of the stored tables")
    run.add_argument(
        "--out", help="folder for the files, tables or models that the job writes"
    )
    run.add_argument(
        "--save", help="store the job's rows as a new Parquet table; else show some"
    )

    for name, publish, help_text in (
        (
            "refresh",
            refresh_site,
            "publish the leagues in a landing folder that have changed",
        ),
        (
            "sync",
            sync_site,
            "refresh, and keep whole files at <season>/<league_id>/data",
        ),
    ):
        update = commands.add_parser(name, help=help_text)
        update.set_defaults(action=_refresh, publish=publish)
        update.add_argument("landing", help="folder of the landed responses")
        update.add_argument("out", help="folder of the published files")
        update.add_argument(
            "--league-ids", type=int, nargs="+", help="publish only these leagues"
        )
        update.add_argument("--layout", choices=LAYOUTS, default=LAYOUTS[0])
        mode = update.add_mutually_exclusive_group()
        mode.add_argument(
            "--force", action="store_true", help="rebuild unchanged leagues too"
        )
        mode.add_argument(
            "--arrivals", action="store_true", help="read only refetched leagues"
        )
        for field in fields(Options):
            kwargs = (
                {"action": "store_true"} if field.type is bool else {"type": field.type}
            )
            update.add_argument(
                f"--{field.name.replace('_', '-')}", default=field.default, **kwargs
            )

    dead = commands.add_parser(
        "dead", help="list the versions that hold no current file"
    )
    dead.set_defaults(action=_dead)
    dead.add_argument("out", help="folder of the published files")
    dead.add_argument(
        "--files", action="store_true", help="list every replaced file instead"
    )

    audit = commands.add_parser(
        "audit", help="list the files and pointers that are not as written"
    )
    audit.set_defaults(action=_audit)
    audit.add_argument("out", help="folder of the published files")
    audit.add_argument(
        "--repair", action="store_true", help="have the next refresh redo them"
    )

    bundle = commands.add_parser(
        "bundle", help="copy one league's files to their plain names"
    )
    bundle.set_defaults(action=_bundle)
    bundle.add_argument("out", help="folder of the published files")
    bundle.add_argument("season", type=int)
    bundle.add_argument("league_id", type=int)
    bundle.add_argument(
        "target", help="folder that gets matches.csv, matches.json and the others"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 1 if a league or a file audit fails."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "run":
        if args.job not in JOBS:
            parser.error(f"there is no job {args.job!r}; see 'dugout list'")
        if args.out and not writes_files(JOBS[args.job]):
            parser.error(
                f"{args.job} writes no files of its own; use --save to store its rows"
            )
    return args.action(args)
