"""The landing folder, where producers deliver events as JSON Lines.

A delivery is either a file ``NAME``, optionally compressed, or a directory of part files named
``NAME`` or ``raw_file=NAME`` (Spark's partition layout). Names that start with a dot or an
underscore are in-progress uploads.
"""

import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass, field
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweir.functions.json_text import STRICT_JSON_OPTIONS
from eventweir.functions.paths import percent_decode
from eventweir.schemas import FILE_LISTING, RAW_EVENT, RAW_FIELDS, STRING, extend_schema
from eventweir.sources import filesystem
from eventweir.sources.filesystem import Entry
from eventweir.sources.tables import create_empty_df

FILES_PER_BATCH = 10_000

_FOLDER_PREFIX = "raw_file="
# The partition directory Spark uses when raw_file is an empty string.
_UNNAMED_FOLDER = f"{_FOLDER_PREFIX}__HIVE_DEFAULT_PARTITION__"
_READ_OPTIONS = {
    "mode": "PERMISSIVE",
    "recursiveFileLookup": "true",
    # A lone carriage return is JSON whitespace and must not be treated as a line separator.
    "lineSep": "\n",
    **STRICT_JSON_OPTIONS,
}


@dataclass
class LandingFolder:
    """Reads deliveries with the fixed event schema, tagging each row with its `raw_file`.

    Bad lines never fail a scan. Blank lines are skipped, an array of objects yields one row per
    element, and a malformed line or JSON scalar yields one row of nulls. A type mismatch sets only
    the affected field to null.
    """

    spark: SparkSession
    path: str
    _listed: dict[str, Entry] = field(default_factory=dict, init=False, repr=False)

    def deliveries(self) -> dict[str, Entry]:
        """List all deliveries by name, including empty ones."""
        entries = filesystem.list_entries(self.spark, self.path)
        self._listed = {
            _get_delivery_name(entry.name): entry
            for entry in entries
            if not entry.name.startswith((".", "_"))
        }
        return self._listed

    def locate(self, names: Collection[str]) -> dict[str, str]:
        """Map the `names` that exist to paths, reusing the cached listing if it has them all."""
        listing = (
            self._listed if self._listed.keys() >= set(names) else self.deliveries()
        )
        return {name: listing[name].path for name in names if name in listing}

    def read(self, paths: Sequence[str] | None = None) -> DataFrame:
        """Read events, opening only the deliveries or part files in `paths` (default: all)."""
        paths = [self.path] if paths is None else paths
        if not paths:
            empty_df = create_empty_df(
                self.spark, extend_schema(RAW_EVENT, raw_file=STRING)
            )
            return empty_df.select("raw_file", *RAW_FIELDS)
        reader = self.spark.read.schema(RAW_EVENT).options(**_READ_OPTIONS)
        events = reader.json([filesystem.escape_glob(path) for path in paths])
        return events.select(self._raw_file(), *RAW_FIELDS)

    def lines(self) -> DataFrame:
        """Return each unparsed `line` with its input `split` and `position`.

        Splits sort in source order within a delivery, and positions are consecutive within a split.
        """
        text_df = self.spark.read.options(**_READ_OPTIONS).text(
            filesystem.escape_glob(self.path)
        )
        return text_df.select(
            self._raw_file(),
            F.struct("_metadata.file_path", "_metadata.file_block_start").alias(
                "split"
            ),
            F.monotonically_increasing_id().alias("position"),
            F.col("value").alias("line"),
        )

    def blamed_by(self, error: Exception) -> str | None:
        """Return the unreadable delivery (e.g. a truncated archive) named in `error`, if any."""
        root = re.escape(filesystem.to_uri_path(self.spark, self.path))
        match = re.search(
            rf"\[FAILED_READ_FILE.*{root}/([^/\s]+)(?:/|\.\s)", str(error)
        )
        return _get_delivery_name(unquote(match[1])) if match else None

    def arrivals(self, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Stream the `raw_file` and `path` of existing and new files without opening them."""
        reader = self.spark.readStream.format("binaryFile").schema(FILE_LISTING)
        reader = reader.options(
            recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
        )
        return reader.load(filesystem.escape_glob(self.path)).select(
            self._raw_file(), "path"
        )

    def deliver(self, lines: DataFrame) -> None:
        """Write archived (raw_file, line) rows to the landing folder as JSON Lines to reprocess.

        There is no shuffle: each task writes its input lines as part files of their deliveries.
        Line order is not preserved, and no job depends on it.
        """
        writer = lines.select("raw_file", "line").write.partitionBy("raw_file")
        writer.mode("append").text(self.path)

    def deliver_empty(self, names: Collection[str]) -> None:
        """Create an empty delivery for each name that does not exist yet."""
        for name in set(names) - self.deliveries().keys():
            folder_name = _FOLDER_PREFIX + quote(name, safe="")
            filesystem.make_folder(self.spark, f"{self.path}/{folder_name}")

    def _raw_file(self) -> Column:
        root = filesystem.to_uri_path(self.spark, self.path)
        relative_path = F.substring_index("_metadata.file_path", f"{root}/", -1)
        entry = percent_decode(F.substring_index(relative_path, "/", 1))
        partition_value = percent_decode(
            F.substr(entry, F.lit(len(_FOLDER_PREFIX) + 1))
        )
        name = F.when(entry.startswith(_FOLDER_PREFIX), partition_value).otherwise(
            entry
        )
        return F.when(entry == _UNNAMED_FOLDER, "").otherwise(name).alias("raw_file")


def _get_delivery_name(entry: str) -> str:
    if entry == _UNNAMED_FOLDER:
        return ""
    if entry.startswith(_FOLDER_PREFIX):
        return unquote(entry.removeprefix(_FOLDER_PREFIX))
    return entry
