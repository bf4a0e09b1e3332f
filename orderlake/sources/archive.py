"""Restore text files from tables of archived lines so that they can be reloaded."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from orderlake.functions.prices import all_not_null
from orderlake.operators.dumps import DUMP_FIELDS
from orderlake.operators.static_data import NAME_LIMITS
from orderlake.sources import text_files
from orderlake.sources.files import Files
from orderlake.sources.scratch import temporary_folder


def restore_dumps(dump_lines: DataFrame, output_dir: str) -> None:
    """Write archived dump lines as CSV files in a new directory, preserving each file's name and first line."""
    text_files.write_numbered(
        dump_lines.filter(all_not_null("line_no")),
        output_dir,
        "file_name",
        ",".join(DUMP_FIELDS),
    )


@contextmanager
def restored_dumps(dump_lines: DataFrame) -> Iterator[str]:
    """Yield a temporary directory containing the archived dump lines as CSV files."""
    with temporary_folder(dump_lines.sparkSession, "dumps") as temp_dir:
        restore_dumps(dump_lines, temp_dir)
        yield temp_dir


@contextmanager
def restored_scripts(script_lines: DataFrame) -> Iterator[dict[str, str]]:
    """Restore the three archived scripts to a temporary directory, preserving line order, and yield their paths."""
    with temporary_folder(script_lines.sparkSession, "scripts") as temp_dir:
        text_files.write_numbered(script_lines, temp_dir, "script_name")
        paths = {name: f"{temp_dir}/script_name={name}" for name in NAME_LIMITS}
        # Create every directory so that a script with no lines is treated as empty rather than missing.
        for path in paths.values():
            Files(script_lines.sparkSession, temp_dir).create_folder(path)
        yield paths
