"""Dialect adapters: one flat record per search hit.

Each adapter explodes the hit array of its dialect's search bodies, reads the
fields with that dialect's defaults, and (Dataverse, GitHub) attaches the file
names from the dataset's latest stored listing.  A hit with odd fields keeps
the default of each odd field instead of being dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestkit.functions.text import strip_tags
from harvestkit.schemas import CREATOR, RECORDS
from harvestkit.taxonomy import DEFAULT_LICENSE, GUESSED_FILE_EXTENSIONS

RESPONSE_COLS = ["response_seq", "fetched_at", "repository_id", "repository_name", "repository_url", "query_string"]
RECORD_COLS = RECORDS.fieldNames()

# Path of the hit array in each dialect's search body.
HIT_ARRAYS = {"zenodo": "$.hits.hits", "dataverse": "$.data.items", "github": "$.items"}


def _v(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant")


def _kind(x: Column) -> Column:
    return F.schema_of_variant(x)


def v_string(v: Column, path: str, default: str | None, null_stays_null: bool = False) -> Column:
    """A string field: its value when it is a JSON string, else ``default``.

    With ``null_stays_null`` an explicit JSON null gives SQL NULL instead.
    """
    x = _v(v, path)
    kind = _kind(x)
    out = F.when(kind == "STRING", F.try_variant_get(x, "$", "string"))
    if null_stays_null:
        out = out.when(kind == "VOID", F.lit(None).cast("string"))
    return out.otherwise(F.lit(default))


def v_string_list(v: Column, path: str) -> Column:
    """An array of strings at ``path``; NULL unless it is a JSON array."""
    return F.try_variant_get(v, path, "array<string>")


def _hits(triaged: DataFrame, *dialects: str) -> DataFrame:
    """One row per hit (``h``) of the ok search responses of the given dialects."""
    search = triaged.filter(F.col("dialect").isin(*dialects) & (F.col("kind") == "search") & (F.col("outcome") == "ok"))
    found = _by_dialect({d: F.try_variant_get("doc", HIT_ARRAYS[d], "array<variant>") for d in dialects})
    return search.select(*RESPONSE_COLS, "dialect", F.posexplode(found).alias("hit_pos", "h")).withColumn(
        "hit_pos", F.col("hit_pos").cast("int")
    )


def _by_dialect(values: dict[str, Column]) -> Column:
    """The value of the row's own dialect."""
    return F.coalesce(*[F.when(F.col("dialect") == dialect, value) for dialect, value in values.items()])


def _object_id_license(obj: Column) -> Column:
    idv = _v(obj, "$.id")
    kind = _kind(idv)
    value = F.try_variant_get(idv, "$", "string")
    return (
        F.when(idv.isNull(), F.lit(DEFAULT_LICENSE))
        .when(kind == "VOID", F.lit("unknown"))
        .when((kind == "STRING") & (value == ""), F.lit("unknown"))
        .when(kind == "STRING", value)
        .otherwise(F.lit(DEFAULT_LICENSE))
    )


def zenodo_license(meta: Column) -> Column:
    """License of a Zenodo hit: an object's id, or the first array element's
    id; anything else is the default.  A null or empty id is 'unknown'."""
    lic = _v(meta, "$.license")
    first = F.when(_kind(lic).startswith("ARRAY"), _v(lic, "$[0]")).otherwise(lic)
    return F.when(_kind(first).startswith("OBJECT"), _object_id_license(first)).otherwise(F.lit(DEFAULT_LICENSE))


def _placeholder_files(files: Column, doi: Column) -> Column:
    fallback = F.when(doi != "", F.array(F.concat(F.substring_index(doi, "/", -1), F.lit(".zip")))).otherwise(
        F.array(F.lit("dataset.zip"))
    )
    return F.when(F.size(files) > 0, files).otherwise(fallback)


def _zenodo_fields() -> dict[str, Column]:
    m = _v(F.col("h"), "$.metadata")
    files = F.transform(
        F.coalesce(F.try_variant_get("h", "$.files", "array<variant>"), F.array().cast("array<variant>")),
        lambda f: v_string(f, "$.key", "file"),
    )
    creators = F.transform(
        F.coalesce(F.try_variant_get(m, "$.creators", "array<variant>"), F.array().cast("array<variant>")),
        lambda c: F.struct(
            v_string(c, "$.name", "Unknown", null_stays_null=True).alias("name"), F.lit("AUTHOR").alias("role")
        ),
    )
    rid = F.try_variant_get(_v(F.col("h"), "$.id"), "$", "string")
    doi = v_string(m, "$.doi", "")
    return {
        "title": v_string(m, "$.title", "Untitled"),
        "description": strip_tags(v_string(m, "$.description", "")),
        "project_url": F.concat("repository_url", F.lit("record/"), F.coalesce(rid, F.lit(""))),
        "doi": doi,
        "upload_date": v_string(m, "$.publication_date", "", null_stays_null=True),
        "language": v_string(m, "$.language", "en", null_stays_null=True),
        "license": zenodo_license(m),
        "keywords_raw": F.coalesce(F.array_join(v_string_list(m, "$.keywords"), ", "), F.lit("")),
        "creators": creators.cast(f"array<{CREATOR.simpleString()}>"),
        "listing_key": F.lit(None).cast("string"),
        "fallback_files": _placeholder_files(files, doi),
    }


def dataverse_listed_names(doc: Column) -> Column:
    """Non-empty ``data.latestVersion.files[].dataFile.filename`` values."""
    files = F.try_variant_get(doc, "$.data.latestVersion.files", "array<variant>")
    return F.filter(
        F.transform(F.coalesce(files, F.array().cast("array<variant>")), lambda f: v_string(f, "$.dataFile.filename", "")),
        lambda n: n != "",
    )


def github_listed_names(doc: Column) -> Column:
    """Names of entries of type 'file' in a contents listing; a body that is
    not an array lists nothing."""
    entries = F.try_variant_get(doc, "$", "array<variant>")
    files = F.filter(
        F.coalesce(entries, F.array().cast("array<variant>")), lambda e: v_string(e, "$.type", "") == "file"
    )
    return F.filter(F.transform(files, lambda e: v_string(e, "$.name", None)), lambda n: n.isNotNull())


def listed_names(dialect: Column, doc: Column) -> Column:
    """File names of a listing body in the given dialect."""
    return F.when(dialect == "dataverse", dataverse_listed_names(doc)).when(
        dialect == "github", github_listed_names(doc)
    )


def listing_rows(triaged: DataFrame) -> DataFrame:
    """Usable listings with their parsed file names."""
    ok = triaged.filter((F.col("kind") == "listing") & (F.col("outcome") == "ok"))
    return ok.select(
        "repository_name", "listing_key", "fetched_at", "response_seq", listed_names(F.col("dialect"), F.col("doc")).alias("listed")
    )


def latest_listed_files(listings: DataFrame) -> DataFrame:
    """(repository_name, listing_key, listed): the file names of each key's newest listing."""
    newest = F.max(F.struct("fetched_at", "response_seq", "listed")).getField("listed")
    return listings.groupBy("repository_name", "listing_key").agg(newest.alias("listed"))


def attach_listed_files(base: DataFrame, listed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Give each base record the names of its listing, or its fallback names.

    ``base`` carries ``listing_key`` (null when it has none) and
    ``fallback_files``; ``listed`` has (repository_name, listing_key, listed).
    The left join keeps every record.  Many records may point at one listing
    (a dataset found by many searches); adaptive execution splits such a
    skewed key across tasks.  Records without a key match nothing and are
    spread by their own number.  Returns the record columns, ``files_listed``
    and any ``keep`` columns.
    """
    # On both sides a hash, as a join column that is constant on one side is not used to deal rows to tasks.
    dealt = F.xxhash64("repository_name", "listing_key")
    joined = base.withColumn("dealt", F.when(F.col("listing_key").isNull(), F.col("response_seq")).otherwise(dealt)).join(
        listed.withColumn("dealt", dealt), ["repository_name", "listing_key", "dealt"], "left"
    )
    has = F.coalesce(F.size("listed"), F.lit(0)) > 0
    return (
        joined.withColumn("files_listed", has)
        .withColumn("file_names", F.when(has, F.col("listed")).otherwise(F.col("fallback_files")))
        .select(*RECORD_COLS, "files_listed", *(keep or []))
    )


def _dataverse_fields() -> dict[str, Column]:
    it = F.col("h")
    authors = F.try_variant_get(it, "$.authors", "array<variant>")
    first_author = F.get(authors, 0)
    author_kind = _kind(first_author)
    name = (
        F.when(author_kind == "STRING", F.try_variant_get(first_author, "$", "string"))
        .when(author_kind == "VOID", F.lit(None).cast("string"))
        .otherwise(F.lit("Unknown"))
    )
    lic_kind = _kind(_v(it, "$.license"))
    lic = v_string(it, "$.license", DEFAULT_LICENSE)
    doi = v_string(it, "$.global_id", "")
    return {
        "title": v_string(it, "$.name", "Untitled"),
        "description": v_string(it, "$.description", ""),
        "project_url": v_string(it, "$.url", "", null_stays_null=True),
        "doi": doi,
        "upload_date": F.substring(v_string(it, "$.published_at", ""), 1, 10),
        "language": F.lit("en"),
        "license": F.when(lic_kind == "VOID", F.lit("unknown")).when(lic == "", F.lit("unknown")).otherwise(lic),
        "keywords_raw": F.coalesce(F.array_join(v_string_list(it, "$.subjects"), ", "), F.lit("")),
        "creators": F.array(F.struct(name.alias("name"), F.lit("AUTHOR").alias("role"))),
        "listing_key": F.when(doi != "", doi),
        "fallback_files": F.array(F.lit("dataset.zip")),
    }


def guessed_files(title: Column, description: Column, exts=GUESSED_FILE_EXTENSIONS) -> Column:
    """['data.X'] for the first X found in the lower-cased description or
    title, else ['README.md']."""
    d, t = F.lower(description), F.lower(title)
    out = F.array(F.lit("README.md"))
    for ext in reversed(exts):
        out = F.when(d.contains(ext) | t.contains(ext), F.array(F.lit(f"data.{ext}"))).otherwise(out)
    return out


def _github_fields() -> dict[str, Column]:
    it = F.col("h")
    spdx = v_string(it, "$.license.spdx_id", "")
    lang = v_string(it, "$.language", "")
    topics = v_string_list(it, "$.topics")
    login = v_string(it, "$.owner.login", "Unknown", null_stays_null=True)
    login_for_key = v_string(it, "$.owner.login", "")
    title = v_string(it, "$.name", "")
    description = v_string(it, "$.description", "")
    return {
        "title": title,
        "description": description,
        "project_url": v_string(it, "$.html_url", "", null_stays_null=True),
        "doi": F.lit(""),
        "upload_date": F.substring(v_string(it, "$.updated_at", ""), 1, 10),
        "language": F.when(lang == "", F.lit("unknown")).otherwise(lang),
        "license": F.when(spdx.isin("NOASSERTION", "none", ""), F.lit("unknown")).otherwise(spdx),
        "keywords_raw": F.when(F.coalesce(F.size(topics), F.lit(0)) > 0, F.array_join(topics, ", "))
        .otherwise(F.col("query_string"))
        ,
        "creators": F.array(F.struct(login.alias("name"), F.lit("AUTHOR").alias("role"))),
        "listing_key": F.concat(login_for_key, F.lit("/"), title),
        "fallback_files": guessed_files(title, description),
    }


DIALECT_FIELDS = {"zenodo": _zenodo_fields, "dataverse": _dataverse_fields, "github": _github_fields}


def base_records(triaged: DataFrame, *dialects: str) -> DataFrame:
    """Records of the given dialects (by default all) before file attachment.

    ``listing_key`` names the record's file listing, null if it has none, and
    ``fallback_files`` are its file names without one.  All dialects are read
    in one scan.
    """
    dialects = dialects or tuple(DIALECT_FIELDS)
    fields = {d: DIALECT_FIELDS[d]() for d in dialects}
    columns = [_by_dialect({d: fields[d][name] for d in dialects}).alias(name) for name in fields[dialects[0]]]
    return _hits(triaged, *dialects).select(*RESPONSE_COLS, "hit_pos", *columns)


def needed_listings(triaged: DataFrame, *keep: str) -> DataFrame:
    """(repository_name, listing_key) of every Dataverse and GitHub hit that names its
    listing, with ``keep`` columns of the hit (hit_pos) and its response."""
    h = F.col("h")
    dataverse = _hits(triaged, "dataverse").select(
        "repository_name", v_string(h, "$.global_id", "").alias("listing_key"), *keep
    )
    github = _hits(triaged, "github").select(
        "repository_name", v_string(h, "$.owner.login", "").alias("owner"), v_string(h, "$.name", "").alias("name"), *keep
    )
    github = github.filter((F.col("owner") != "") & (F.col("name") != ""))
    github = github.select("repository_name", F.concat_ws("/", "owner", "name").alias("listing_key"), *keep)
    return dataverse.filter(F.col("listing_key") != "").unionByName(github)


def _with_files(triaged: DataFrame, *dialects: str) -> DataFrame:
    return attach_listed_files(base_records(triaged, *dialects), latest_listed_files(listing_rows(triaged)))


def zenodo_records(triaged: DataFrame) -> DataFrame:
    """Records of ok Zenodo search responses (``hits.hits``)."""
    return base_records(triaged, "zenodo").withColumnRenamed("fallback_files", "file_names").select(*RECORD_COLS)


def dataverse_records(triaged: DataFrame) -> DataFrame:
    """Records of ok Dataverse search responses (``data.items``), every site."""
    return _with_files(triaged, "dataverse").select(*RECORD_COLS)


def github_records(triaged: DataFrame) -> DataFrame:
    """Records of ok GitHub search responses (``items``)."""
    return _with_files(triaged, "github").select(*RECORD_COLS)


def source_records(triaged: DataFrame) -> DataFrame:
    """Records of all three dialects, no de-duplication."""
    return _with_files(triaged).select(*RECORD_COLS)


def listing_coverage(triaged: DataFrame) -> DataFrame:
    """Per Dataverse or GitHub site: records, records with listed file names
    and records that fell back to placeholder or guessed names."""
    return _with_files(triaged, "dataverse", "github").groupBy("repository_name").agg(
        F.count(F.lit(1)).alias("n_hits"),
        F.count_if("files_listed").alias("n_listed"),
        F.count_if(~F.col("files_listed")).alias("n_fallback"),
    )


def hits_per_response() -> Column:
    """Number of records an ok search response yields (0 when not ok)."""
    n = F.lit(0)
    for dialect, path in HIT_ARRAYS.items():
        size = F.coalesce(F.size(F.try_variant_get("doc", path, "array<variant>")), F.lit(0))
        n = F.when(F.col("dialect") == dialect, size).otherwise(n)
    return F.when(F.col("outcome") == "ok", n).otherwise(F.lit(0))
