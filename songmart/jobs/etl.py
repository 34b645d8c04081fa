"""End-to-end batch ETL: load CSV files into staging, build the star schema and publish views."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from songmart.jobs.mart import MartBuild, publish_to_catalog, publish_views
from songmart.jobs.staging import (
    FILE_VERDICTS,
    validate_files,
    load_valid_files,
    get_staging_version,
    build_staged_shop,
)
from songmart.periods import AS_OF
from songmart.session import run_concurrently
from songmart.sources.csv_records import STANDARD_FORMAT, CsvFormat
from songmart.sources.stage import read_stage
from songmart.storage.release import Release
from songmart.storage.scratch import Scratch, resolve_output_folder

REJECTED_FILES = "refused_files"

log = logging.getLogger(__name__)


class RejectedFilesError(Exception):
    """Raised when `require_sound` is set and any file fails validation.

    `attempt` holds the unpublished release.
    """

    def __init__(self, message: str, attempt: Release):
        super().__init__(message)
        self.attempt = attempt


def run_etl(
    spark: SparkSession,
    stage_dir: str,
    mart_dir: str,
    as_of: date = AS_OF,
    csv_format: CsvFormat = STANDARD_FORMAT,
    require_sound: bool = False,
    database: str | None = None,
) -> Release:
    """Rebuild the mart in `mart_dir` from the valid files in `stage_dir`.

    The mart's `file_verdicts` table holds each file's validation result, and `refused_files` lists
    the rejected files. If `require_sound` is set, any rejection fails the run after both reports
    are written, leaving the published mart unchanged. If `database` is set, its persistent views
    are repointed to the new mart.

    Staging tables are dropped once the mart is written. Rerunning after an interruption writes
    only the missing mart tables, provided the same files pass validation.
    """
    with Scratch(spark) as scratch:
        lines = read_stage(spark, stage_dir, scratch)
        validation_results = scratch.keep(validate_files(lines, csv_format))
        version = get_staging_version(validation_results, csv_format)
        pending_release = MartBuild.release_for(spark, mart_dir, version, as_of)
        _write_file_reports(pending_release, validation_results, require_sound)
        staging = Release.begin(spark, scratch.new_path("staging"))
        load_valid_files(lines, validation_results, staging, csv_format)
        mart = MartBuild(
            build_staged_shop(staging, scratch), mart_dir, version, as_of
        ).finish()
    if database is not None:
        publish_to_catalog(spark, mart_dir, database)
    return mart


def etl_full_run(
    spark: SparkSession,
    stage_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    csv_format: CsvFormat = STANDARD_FORMAT,
    require_sound: bool = False,
    database: str | None = None,
) -> DataFrame:
    """Build the mart and its five views from CSV files and return yearly revenue by genre."""
    mart_dir = resolve_output_folder(spark, output_dir)
    mart = run_etl(
        spark, stage_dir, mart_dir, as_of, csv_format, require_sound, database
    )
    return publish_views(mart)["genre_yearly_revenue_stats"]


def _write_file_reports(
    release: Release, validation_results: DataFrame, require_sound: bool
) -> None:
    """Write both validation reports, raising on rejected files if `require_sound` is set.

    A resumed run overwrites the reports, since more files may have arrived in the meantime.
    """
    reports = {
        FILE_VERDICTS: validation_results,
        REJECTED_FILES: validation_results.filter("status = 'refused'"),
    }
    _, rejected = run_concurrently(
        release.spark, lambda report: release.rewrite(*report), reports.items()
    )
    if rejected_count := rejected.count():
        message = f"{rejected_count} files were refused, see {release.folders(REJECTED_FILES)[0]}"
        if require_sound:
            raise RejectedFilesError(message, release)
        log.warning(message)
