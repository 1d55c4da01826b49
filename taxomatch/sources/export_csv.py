"""Reading the raw CSV exports: patent export files and crosswalk sheets.

Patent export files start with a byte-order mark and a few metadata lines
before the header; values may hold quoted commas, doubled quotes and line
breaks. Crosswalk sheets are exported with a plain header line. All values
are read as text, with no type guessing: '10', '01~03', 'NA' and 'nan'
stay exactly as written.

Files are read in pieces by many tasks, however large one of them is. A line
break inside a value does not end a row, and whether a piece begins inside a
value depends on the quotes before it. So a first pass counts the quotes of
every piece, and a second one joins lines to rows.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxomatch.operators.catalog import dense_number
from taxomatch.operators.joins import NARROW_ROWS
from taxomatch.operators.workers import ship_by_value
from taxomatch.sources.storage import shared_dir

# Header names of the patent export columns matching needs, by our name.
EXPORT_COLUMNS = {"record_id": "번호", "title_raw": "명칭(원문)", "ipc_raw": "국제특허분류"}

# Header names of the two crosswalk sheets, by our name.
RULE_COLUMNS = {"ipc_pattern": "특허코드(IPC)", "ksic_cell": "KSIC(제11차)"}
GOODS_COLUMNS = {"ksic_code": "ksic 세세분류(11차)", "item_raw": "지정상품(국문)"}

# A null marker no real cell holds, so that an unquoted empty field reads
# as null while a quoted empty string reads as ''.
_NULL_MARK = "\u0001"

# Lines of a piece are numbered below this, so piece and line make one number.
_PIECE_LINES = 1 << 33

_ROWS_SCHEMA = "piece bigint, line bigint, text string, begins boolean, ends boolean"


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines with their file and the start of the piece they were read with, in order within a piece."""
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("seq"),
        "value",
        (F.regexp_count("value", F.lit('"')) % 2 == 1).alias("odd"),
    )


def _header_cells(line: Column) -> Column:
    return F.transform(F.split(line, ","), lambda c: F.regexp_replace(c, '^\ufeff?"?|"?\r?$', ""))


def _pieces(lines: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """One row per piece, numbered by file name, path and place in the file.

    ``inside`` tells whether the piece begins inside a quoted value.
    ``head`` is where the file's header stands, (piece, line), and
    ``cells`` holds its names; both are null if no line names a column.
    """
    named = F.exists(_header_cells(F.col("value")), lambda c: c.isin(*names))
    found = lines.groupBy("path", "file", "block").agg(
        F.count_if("odd").alias("odd"), F.min("seq").alias("first"), F.min(F.when(named, F.struct("seq", "value"))).alias("header")
    )
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # One row per piece is all that meets in one task.
    numbered = found.withColumns({
        "piece": F.row_number().over(Window.orderBy("file", "path", "block")).cast("bigint"),
        "inside": F.coalesce(F.sum("odd").over(before), F.lit(0)) % 2 == 1,
    })
    header = F.when(F.col("header").isNotNull(), F.struct(F.struct("piece", (F.col("header.seq") - F.col("first")).alias("line")).alias("head"), _header_cells(F.col("header.value")).alias("cells")))
    whole_file = Window.partitionBy("path")
    return numbered.withColumn("header", F.min(header).over(whole_file)).select("path", "file", "block", "piece", "inside", "header.head", "header.cells")


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of the text from its lines (piece, inside, odd, value), piece after piece.

    A row that goes over the border of a piece comes out in parts, which
    lack their beginning or their end.
    """
    piece, line, first, held, inside, begins = None, 0, 0, [], False, True
    for batch in batches:
        out = []
        for p, starts_inside, odd, value in zip(*(batch.column(c).to_pylist() for c in ("piece", "inside", "odd", "value"))):
            if p != piece:
                if held:
                    out.append((piece, first, "\n".join(held), begins, False))
                piece, line, held, inside, begins = p, 0, [], starts_inside, not starts_inside
            if not held:
                first = line
            held.append(value)
            line += 1
            inside ^= odd
            if not inside:
                out.append((piece, first, "\n".join(held), begins, True))
                held, begins = [], True
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["piece", "line", "text", "begins", "ends"])
    if held:
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (piece, first, "\n".join(held), begins, False)], ["piece", "line", "text", "begins", "ends"])


def _rows(lines: DataFrame, pieces: DataFrame) -> DataFrame:
    """Whole rows as text: piece and line where they begin, text."""
    ship_by_value(sys.modules[__name__])
    starts = pieces.select("path", "block", "piece", "inside")
    if pieces.limit(NARROW_ROWS + 1).count() <= NARROW_ROWS:
        placed = lines.join(F.broadcast(starts), ["path", "block"])
    else:
        placed = lines.join(starts, ["path", "block"]).sortWithinPartitions("piece", "seq")
    rows = placed.select("piece", "inside", "odd", "value").mapInArrow(_join_lines, _ROWS_SCHEMA)
    whole = rows.where("begins and ends").select("piece", "line", "text")
    if pieces.where("inside").isEmpty():
        return rows.where("begins").select("piece", "line", "text")
    # At most two parts per piece: each row's parts follow the one it begins with.
    parts = rows.where("not (begins and ends)").join(pieces.select("piece", "path"), "piece")
    so_far = Window.partitionBy("path").orderBy("piece", "line")
    parts = parts.withColumn("row", F.count_if("begins").over(so_far)).groupBy("path", "row")
    joined = parts.agg(F.array_sort(F.collect_list(F.struct("piece", "line", "text"))).alias("parts"))
    return whole.unionByName(joined.select("parts.piece", "parts.line", "parts.text").select(F.col("piece")[0].alias("piece"), F.col("line")[0].alias("line"), F.array_join("text", "\n").alias("text")))


def read_csv_rows(spark: SparkSession, path: str, required: dict[str, str]) -> DataFrame:
    """Data rows of CSV files: export_file, src_pos and the ``required`` columns by our name.

    ``required`` maps our names to header names. Each file's first line that
    names one of them is its header, and what stands before it is dropped.
    Fails, naming the column, when a file's header lacks one. ``src_pos``
    grows over all files in code-point order of their names, then in file
    order; it has gaps. Blank lines between rows are dropped.
    """
    shared_dir(spark)
    lines = _lines(spark, path)
    pieces = _pieces(lines, tuple(required.values())).checkpoint(eager=True)
    lacking = F.filter(F.array(*[F.lit(n) for n in required.values()]), lambda n: ~F.array_contains("cells", n))
    for bad in pieces.where(F.col("cells").isNull() | (F.size(lacking) > 0)).select("path", lacking.alias("lacking")).limit(1).collect():
        raise ValueError(f"{bad['path']}: header lacks required column {bad['lacking'][0]!r}" if bad["lacking"] else f"{bad['path']}: no header naming {', '.join(required.values())}")
    width = pieces.agg(F.max(F.size("cells"))).first()[0] or 1

    options = {"quote": '"', "escape": '"', "nullValue": _NULL_MARK, "multiLine": "true"}
    text = F.regexp_replace("text", "\r$", "")
    heads = pieces.select("piece", "file", "head", *[F.array_position("cells", n).cast("int").alias(f"at_{ours}") for ours, n in required.items()])
    rows = _rows(lines, pieces).withColumn("text", text).where("text != ''").join(F.broadcast(heads) if heads.limit(NARROW_ROWS + 1).count() <= NARROW_ROWS else heads, "piece")
    rows = rows.where(F.struct("piece", "line") > F.col("head"))
    parsed = rows.withColumn("row", F.from_csv("text", F.lit(", ".join(f"c{i} string" for i in range(width))), options))
    cells = parsed.withColumn("values", F.array(*[F.col(f"row.c{i}") for i in range(width)]))
    return cells.select(
        F.col("file").alias("export_file"), (F.col("piece") * _PIECE_LINES + F.col("line")).alias("src_pos"), *[F.element_at("values", F.col(f"at_{ours}")).alias(ours) for ours in required]
    )


def read_record_export(spark: SparkSession, path: str, with_src_pos: bool = False) -> DataFrame:
    """Read patent export CSV files into export_file, record_id, title_raw, ipc_raw.

    Every file's header is validated, and its preamble dropped. Values are
    exact text; empty fields read as ''. With ``with_src_pos``, src_pos
    gives the order over all files, by file name and then by line, that
    first-row-wins de-duplication needs.
    """
    rows = read_csv_rows(spark, path, EXPORT_COLUMNS)
    order = ["src_pos"] if with_src_pos else []
    return rows.select("export_file", *order, *[F.coalesce(c, F.lit("")).alias(c) for c in EXPORT_COLUMNS])


def _numbered(rows: DataFrame) -> DataFrame:
    """``rows`` with src_pos counted from 1."""
    return dense_number(rows.withColumnRenamed("src_pos", "_at"), "_at", "_n").withColumn("src_pos", F.col("_n") + 1)


def read_crosswalk_sheets(spark: SparkSession, rules_path: str, goods_path: str) -> DataFrame:
    """Read both crosswalk sheets into sheet, src_pos, pattern_or_code, cell_or_item.

    src_pos is the 1-based line order in the file. Empty fields read as
    null and quoted empty strings as ''. Catalog codes must parse as
    numbers; a non-numeric code fails the job, naming the value.
    """
    rules = _numbered(read_csv_rows(spark, rules_path, RULE_COLUMNS)).select(
        F.lit("rules").alias("sheet"), "src_pos", F.col("ipc_pattern").alias("pattern_or_code"), F.col("ksic_cell").alias("cell_or_item")
    )
    code = F.col("ksic_code")
    checked = F.when(
        code.isNotNull() & F.expr("try_cast(ksic_code AS DOUBLE)").isNull(),
        F.raise_error(F.concat(F.lit("non-numeric catalog code: "), code)),
    ).otherwise(code)
    goods = _numbered(read_csv_rows(spark, goods_path, GOODS_COLUMNS)).select(
        F.lit("goods").alias("sheet"), "src_pos", checked.cast("string").alias("pattern_or_code"), F.col("item_raw").alias("cell_or_item")
    )
    return rules.unionByName(goods)


def crosswalk_tables(sheets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split read sheets into raw rules (src_pos, ipc_pattern, ksic_cell) and
    raw catalog rows (src_pos, ksic_code, item_raw) for the preparation jobs."""
    rules = sheets.where(F.col("sheet") == "rules").select(
        "src_pos", F.col("pattern_or_code").alias("ipc_pattern"), F.col("cell_or_item").alias("ksic_cell")
    )
    goods = sheets.where(F.col("sheet") == "goods").select(
        "src_pos", F.col("pattern_or_code").cast("double").alias("ksic_code"), F.col("cell_or_item").alias("item_raw")
    )
    return rules, goods
