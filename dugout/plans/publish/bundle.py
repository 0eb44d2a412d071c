"""Export one league's published files under their output names, ready for a web server."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from dugout.plans.publish.tables import OUTPUTS
from dugout.sinks.site import Site
from dugout.sinks.whole_files import join_parts
from dugout.storage import qualify_path


def bundle_league(
    spark: SparkSession, out_dir: str, season: int, league_id: int, target_dir: str
) -> None:
    """Copy a league's current files from ``out_dir`` to ``<target_dir>/matches.csv`` and so on.

    A large league's part files are concatenated while streaming. Raises ValueError before copying
    anything if an output is missing.
    """
    league_filter = F.isnull("league_id") | (F.col("league_id") == league_id)
    files = (
        Site(spark, out_dir).files().filter((F.col("season") == season) & league_filter)
    )
    part_paths = {name: [] for name in OUTPUTS}
    for file in files.orderBy("part").collect():
        part_paths[file.output].append(file.path)
    if missing := [name for name, paths in part_paths.items() if not paths]:
        raise ValueError(
            f"League {league_id} of {season} has 0 files for {', '.join(missing)}."
        )
    for name, paths in part_paths.items():
        join_parts(paths, f"{qualify_path(spark, target_dir)}/{name}")
