"""Master-data repair: condition labels and groups, failure taxonomy.

Each repair is a pure DataFrame transformation of the master table; the
job in :mod:`oeeforge.plans.jobs` backs the table up and writes the result
as one replacement.  Prefix and code lists are stated once, here.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Standard English description of known condition codes.
CONDITION_LABELS = {
    "106": "Idle",
    "1000": "Running",
    "1001": "Waiting",
    "1002": "Cooling phase during molding",
    "1003": "Micro Stop",
    "1012": "Repair",
    "2000": "Breakdown",
    "2002": "Calibration",
    "3001": "Material Check",
    "5001": "Cleaning",
    "6001": "Setup",
    "7001": "Meeting",
}

#: Condition group of each listed code: 6 operational, 4 unplanned
#: downtime, 5 planned downtime.
OPERATIONAL_CODES = ("1000", "1001", "1002", "1200", "1003")
UNPLANNED_CODES = ("1012", "2000", "2100")
PLANNED_CODES = ("2002", "3000", "3001", "3002", "3100", "3003", "3005", "6001", "5001", "3004")

#: Names and descriptions of the regrouped condition groups.
CONDITION_GROUPS = {
    4: ("Unplanned Downtime", "Breakdowns, repairs, part shortage"),
    5: (
        "Planned Downtime",
        "Setup, cleaning, calibration, preventive maintenance, trial runs, material checks, inventory checks, meetings, breaks",
    ),
    6: ("Operational", "Running, waiting, micro stop, rate deviation, cooling phase during molding"),
}

GENERATED_PREFIX = "GEN-"
VERDICT_DELETE = "A_SUPPRIMER (genere)"
VERDICT_KEEP = "A_SAUVER (type metier reel)"

#: Failure codes moved to a new group, and the one code moved together
#: with its exact description.
GROUP_REASSIGNMENTS = {
    "FT-EL01": 26,
    "FT-EL02": 26,
    "FT-EL03": 26,
    "FT-CS01": 27,
    "FT-CS02": 27,
}
CODE_WITH_DESC_REASSIGNMENT = ("2001", "Short Shot (Incomplete fill)", 25)

#: Generated failure-type code prefix -> canonical code and description.
CANONICAL_TYPES = {
    "GEN-FT-SB-": ("FT-SB", "Solder Bridge"),
    "GEN-FT-IS-": ("FT-IS", "Insufficient Solder"),
    "GEN-FT-MC-": ("FT-MC", "Missing Component"),
    "GEN-FT-WC-": ("FT-WC", "Wrong Component"),
    "GEN-FT-SC-": ("FT-SC", "Short Circuit"),
    "GEN-FT-OC-": ("FT-OC", "Open Circuit"),
}

#: Generated failure-group name prefix -> canonical name.
CANONICAL_GROUP_NAMES = {
    "GEN-Solder Defects-": "Solder Defects",
    "GEN-Component Defects-": "Component Defects",
    "GEN-PCB Defects-": "PCB Defects",
    "GEN-Process Defects-": "Process Defects",
    "GEN-Electrical Failures-": "Electrical Failures",
    "GEN-Cosmetic Defects-": "Cosmetic Defects",
}

#: Generated failure-group description prefix -> canonical description.
CANONICAL_GROUP_DESCS = {
    "Generated solder defects": "Solder defects",
    "Generated component defects": "Component defects",
    "Generated PCB defects": "PCB defects",
    "Generated process defects": "Process defects",
    "Generated electrical failures": "Electrical failures",
    "Generated cosmetic defects": "Cosmetic defects",
}


def _by_prefix(col: Column, mapping: dict, pick=lambda v: v) -> Column:
    expr = None
    for prefix, value in mapping.items():
        cond = col.startswith(prefix)
        expr = F.when(cond, pick(value)) if expr is None else expr.when(cond, pick(value))
    return expr.otherwise(col)


# ------------------------------------------------------------ conditions


def normalize_condition_labels(conditions: DataFrame, labels: dict = CONDITION_LABELS) -> DataFrame:
    """Known condition codes get their standard English description."""
    m = F.create_map(*[F.lit(x) for kv in labels.items() for x in kv])
    return conditions.select(
        "id",
        "group_id",
        "condition_name",
        F.coalesce(m[F.col("condition_name")], F.col("condition_description")).alias("condition_description"),
    )


def assign_condition_groups(conditions: DataFrame, as_of=None) -> DataFrame:
    """Regroup conditions by code (6 operational, 4 unplanned downtime, 5
    planned downtime); every row is stamped ``updated_at``."""
    n = F.col("condition_name")
    g = (
        F.when(n.isin(*OPERATIONAL_CODES), 6)
        .when(n.isin(*UNPLANNED_CODES), 4)
        .when(n.isin(*PLANNED_CODES), 5)
        .otherwise(F.col("group_id"))
        .cast("bigint")
    )
    stamp = F.lit(as_of or _dt.datetime.now(_dt.timezone.utc)).cast("timestamp")
    return conditions.select(
        "id", g.alias("group_id"), "condition_name", "condition_description", stamp.alias("updated_at")
    )


def rename_condition_groups(regrouped: DataFrame, groups: dict = CONDITION_GROUPS) -> DataFrame:
    """Name and description of each group in use, with its condition
    count; groups without a published name get NULLs."""
    a = regrouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("condition_count"))
    names = F.create_map(*[x for k, (nm, _) in groups.items() for x in (F.lit(k), F.lit(nm))])
    descs = F.create_map(*[x for k, (_, d) in groups.items() for x in (F.lit(k), F.lit(d))])
    return a.select(
        "group_id",
        names[F.col("group_id")].alias("group_name"),
        descs[F.col("group_id")].alias("group_description"),
        "condition_count",
    )


# ------------------------------------------------------ failure taxonomy


def _orphan_flag(types: DataFrame, groups: DataFrame) -> DataFrame:
    g = groups.select(F.col("id").alias("_gid")).distinct().withColumn("_has", F.lit(True))
    j = types.join(g, types.failure_group_id == g._gid, "left")
    return j.withColumn("_orphan", F.col("_has").isNull()).drop("_gid", "_has")


def find_orphans(types: DataFrame, groups: DataFrame) -> DataFrame:
    """Failure types whose group is NULL or missing, with a verdict:
    delete generated clones, keep real business types."""
    o = _orphan_flag(types, groups).where("_orphan")
    gen = F.col("failure_type_code").startswith(GENERATED_PREFIX)
    return o.select(
        "failure_type_id",
        "failure_type_code",
        "failure_type_desc",
        "failure_group_id",
        F.when(gen, VERDICT_DELETE).otherwise(VERDICT_KEEP).alias("verdict"),
    )


def purge_generated_orphans(types: DataFrame, groups: DataFrame) -> DataFrame:
    """All failure types except those both orphaned and generated."""
    from oeeforge.sources.maintenance import delete_using

    victims = find_orphans(types, groups).where(F.col("failure_type_code").startswith(GENERATED_PREFIX))
    return delete_using(types, victims, ["failure_type_id"])


def orphan_counts(types: DataFrame, groups: DataFrame) -> DataFrame:
    """Orphans per verdict and the orphans left once generated ones are
    purged (always present)."""
    o = find_orphans(types, groups)
    short = F.when(F.col("verdict") == VERDICT_DELETE, "A_SUPPRIMER").otherwise("A_SAUVER")
    per = o.groupBy(short.alias("verdict")).agg(F.count(F.lit(1)).alias("nb"))
    left = find_orphans(purge_generated_orphans(types, groups), groups).agg(
        F.count(F.lit(1)).alias("nb")
    ).select(F.lit("RESTANTS_APRES_PURGE").alias("verdict"), "nb")
    return per.unionByName(left)


def reassign_failure_groups(
    types: DataFrame,
    moves: dict = GROUP_REASSIGNMENTS,
    code_with_desc: tuple = CODE_WITH_DESC_REASSIGNMENT,
) -> DataFrame:
    """Move listed codes (and one code with its exact description) to
    their proper group, orphaned or not."""
    code = F.col("failure_type_code")
    expr = None
    for c, g in moves.items():
        expr = F.when(code == c, g) if expr is None else expr.when(code == c, g)
    c, d, g = code_with_desc
    expr = expr.when((code == c) & (F.col("failure_type_desc") == d), g)
    return types.withColumn("failure_group_id", expr.otherwise(F.col("failure_group_id")).cast("bigint"))


BASE_NAME_PATTERN = r"^Generated (.+) [0-9]+$"


def verify_clones(types: DataFrame) -> DataFrame:
    """Each generated type with its base name (from ``Generated <X> <n>``)
    and whether a real type carries that description."""
    gen = types.where(F.col("failure_type_code").startswith(GENERATED_PREFIX))
    desc = F.col("failure_type_desc")
    base = F.when(desc.rlike(BASE_NAME_PATTERN), F.regexp_extract(desc, BASE_NAME_PATTERN, 1)).otherwise(desc)
    gen = gen.select("failure_type_id", "failure_type_code", "failure_type_desc", base.alias("base_name"))
    originals = (
        types.where(~F.col("failure_type_code").startswith(GENERATED_PREFIX))
        .select(F.col("failure_type_desc").alias("base_name"))
        .distinct()
        .withColumn("_orig", F.lit(True))
    )
    j = gen.join(originals, "base_name", "left")
    return j.select(
        "failure_type_id",
        "failure_type_code",
        "failure_type_desc",
        "base_name",
        F.when(F.col("_orig"), "OK_original_present").otherwise("ORPHELIN_a_verifier").alias("controle"),
    )


def clone_counts(types: DataFrame) -> DataFrame:
    """Generated types with and without a real original."""
    v = verify_clones(types)
    c = F.when(F.col("controle") == "OK_original_present", "OK_original_present").otherwise("ORPHELIN")
    return v.groupBy(c.alias("controle")).agg(F.count(F.lit(1)).alias("nb"))


def canonicalize_failure_types(types: DataFrame, rules: dict = CANONICAL_TYPES) -> DataFrame:
    """Generated types take the canonical code and description of their
    code prefix; both decided from the original code.  Rows never merge."""
    code = F.col("failure_type_code")
    new_code = _by_prefix(code, rules, lambda v: F.lit(v[0]))
    expr = None
    for prefix, (_, desc) in rules.items():
        cond = code.startswith(prefix)
        expr = F.when(cond, desc) if expr is None else expr.when(cond, desc)
    new_desc = expr.otherwise(F.col("failure_type_desc"))
    return types.select(
        "failure_type_id",
        new_code.alias("failure_type_code"),
        new_desc.alias("failure_type_desc"),
        "site_id",
        "failure_group_id",
    )


def canonicalize_failure_groups(
    groups: DataFrame, names: dict = CANONICAL_GROUP_NAMES, descs: dict = CANONICAL_GROUP_DESCS
) -> DataFrame:
    """Generated group names and descriptions, independently, to canonical
    text by prefix.  Ids never merge."""
    return groups.select(
        "id",
        _by_prefix(F.col("failure_group_name"), names, F.lit).alias("failure_group_name"),
        _by_prefix(F.col("failure_group_desc"), descs, F.lit).alias("failure_group_desc"),
    )


def inspect_taxonomy(types: DataFrame, groups: DataFrame) -> DataFrame:
    """What is still generated: types with a ``GEN-FT-`` code, groups with
    a ``GEN-`` name or a ``Generated`` description."""
    t = types.where(F.col("failure_type_code").startswith("GEN-FT-")).select(
        F.lit("type").alias("kind"),
        F.col("failure_type_id").alias("id"),
        F.col("failure_type_code").alias("code_or_name"),
        F.col("failure_type_desc").alias("description"),
    )
    g = groups.where(
        F.col("failure_group_name").startswith(GENERATED_PREFIX) | F.col("failure_group_desc").startswith("Generated")
    ).select(
        F.lit("group").alias("kind"),
        "id",
        F.col("failure_group_name").alias("code_or_name"),
        F.col("failure_group_desc").alias("description"),
    )
    return t.unionByName(g)


def types_with_description(types: DataFrame, description: str) -> DataFrame:
    """Failure types carrying one exact description."""
    return types.where(F.col("failure_type_desc") == description)


def remap_failure_ids(bookings: DataFrame, mapping: dict | None = None) -> DataFrame:
    """Repoint bookings from retired failure ids to their replacements
    (default 31 → 52); blanks, ``'NULL'`` and other ids are untouched."""
    from oeeforge.functions import int_text

    mapping = mapping or {31: 52}
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    target = m[int_text("failed_id")]
    return bookings.select(
        "booking_id",
        "station_id",
        F.when(target.isNotNull(), target.cast("string")).otherwise(F.col("failed_id")).alias("failed_id"),
    )


def backfill_station_names(kpi: DataFrame, stations: DataFrame) -> DataFrame:
    """Refresh the copied station name from the station master where the
    station exists (even to a NULL name); other rows keep theirs."""
    from oeeforge.sources.maintenance import update_from

    s = stations.select(F.col("id").alias("station_id"), "name").dropDuplicates(["station_id"])
    return update_from(kpi, s, ["station_id"], {"station_name": "name"})
