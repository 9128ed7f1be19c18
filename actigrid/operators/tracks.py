"""Two-track timelines: activity and posture combined second by second, then coded.

Both tracks are held as runs. :func:`merge_track_segments` cuts a session at every
point where either track changes, giving *segments* during which both tracks are
constant; fills, carries and codes then run over segments, and only the finished
timeline is expanded to ticks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from actigrid.functions import blank_to_null, collapse_spaces

KEYS = ["id", "do"]

# Posture codes that make a second sedentary, and those that make it light.
SEDENTARY_POSTURES = ["sitting", "lying", "kneel_squat"]
LIGHT_POSTURES = ["stand", "stand_move", "stretch"]
# In the ground truth, standing with movement has the intensity that its coder gave.
LIGHT_TRUTH_POSTURES = ["stand", "stretch"]
# Activity codes of travelling by car, where sitting is split out as 'sed_drive'.
DRIVING_ACTIVITIES = ["trav_drive", "trav_pass"]
# Activity codes during which the work sector is shown.
WORK_ACTIVITIES = ["work_general", "work_screen"]
# The sport-participation code that the exercise modifier refines.
SPORT_CODE = "ex_sport"


def merge_track_segments(
    runs: DataFrame, fields: dict[str, list[str]], keys: list[str] = KEYS, track: str = "track"
) -> DataFrame:
    """Segments over which every track's state is constant (full outer combination).

    ``runs`` hold disjoint runs per (keys, track) with ``start``/``end``; ``fields``
    names, per track value, the payload columns to carry. The result has keys,
    ``start``, ``end`` and ``<track>_<field>`` columns, NULL where a track has no tick.
    Seconds covered by no track give no segment.

    Every run emits a change point at its start, and one more at its end + 1 when the
    track's next run does not start there (a gap or the track's end). One pass over the
    runs, one aggregate per change point and one running window per session: all keyed
    by the session.
    """
    w_track = Window.partitionBy(*keys, track).orderBy("start")
    marked = runs.withColumn("_next_start", F.lead("start").over(w_track))
    change = F.array(
        F.struct(F.col("start").alias("tick"), F.lit(True).alias("present")),
        F.when(
            F.col("_next_start").isNull() | (F.col("_next_start") > F.col("end") + 1),
            F.struct((F.col("end") + 1).alias("tick"), F.lit(False).alias("present")),
        ),
    )
    points = marked.select(*keys, track, *{c for cols in fields.values() for c in cols}, F.explode(change).alias("_c")).where(
        F.col("_c").isNotNull()
    )
    per_tick = points.groupBy(*keys, F.col("_c.tick").alias("tick")).agg(
        *[
            F.max(
                F.when(
                    F.col(track) == tv,
                    F.struct(
                        F.col("_c.present").alias("present"),
                        *[F.when(F.col("_c.present"), F.col(c)).alias(c) for c in cols],
                    ),
                )
            ).alias(tv)
            for tv, cols in fields.items()
        ]
    )
    w = Window.partitionBy(*keys).orderBy("tick")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = per_tick.select(
        *keys,
        F.col("tick").alias("start"),
        (F.lead("tick").over(w) - 1).alias("end"),
        *[F.last(tv, ignorenulls=True).over(running).alias(tv) for tv in fields],
    )
    any_present = None
    for tv in fields:
        p = F.coalesce(F.col(f"{tv}.present"), F.lit(False))
        any_present = p if any_present is None else (any_present | p)
    out = state.where(F.col("end").isNotNull() & any_present)
    return out.select(
        *keys, "start", "end",
        *[
            F.when(F.col(f"{tv}.present"), F.col(f"{tv}.{c}")).alias(f"{tv}_{c}")
            for tv, cols in fields.items()
            for c in cols
        ],
    )


def _struct_ddl(df: DataFrame, cols: list[str]) -> str:
    return ",".join(f"`{c}`:{df.schema[c].dataType.simpleString()}" for c in cols)


def carry_forward(df: DataFrame, cols: dict[str, Column | str], keys: list[str] = KEYS, order: str = "start") -> DataFrame:
    """Add columns holding the latest non-null value of each expression up to the row."""
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    exprs = {name: (F.col(e) if isinstance(e, str) else e) for name, e in cols.items()}
    return df.withColumns({name: F.last(e, ignorenulls=True).over(w) for name, e in exprs.items()})


def fill_both_ways(df: DataFrame, cols: list[str], keys: list[str] = KEYS, order: str = "start") -> DataFrame:
    """Each column takes the latest non-null value at or before the row, else the
    earliest after it, within ``keys``. The backward pass runs a descending running
    frame (a frame ending at the partition's end would be quadratic)."""
    fwd = Window.partitionBy(*keys).orderBy(F.col(order)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bwd = Window.partitionBy(*keys).orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    step = df.withColumns({f"_f_{c}": F.last(c, ignorenulls=True).over(fwd) for c in cols})
    step = step.withColumns({f"_b_{c}": F.last(c, ignorenulls=True).over(bwd) for c in cols})
    return step.withColumns({c: F.coalesce(F.col(f"_f_{c}"), F.col(f"_b_{c}")) for c in cols}).drop(
        *[f"_f_{c}" for c in cols], *[f"_b_{c}" for c in cols]
    )


# Ticks of a session that one task fills: about a day of seconds.
FILL_TICKS = 86_400


def fill_in_blocks(df: DataFrame, cols: list[str], keys: list[str] = KEYS, order: str = "start", ticks: int = FILL_TICKS) -> DataFrame:
    """:func:`fill_both_ways` for groups of any length.

    A group is cut into blocks of ``ticks`` along ``order``. Each block's last and first values are
    carried over the blocks, of which there are few, and every block is then filled by itself, so one
    long session spreads over many tasks. ``df`` is read twice and should be a stored table.
    """
    df = df.withColumn("_block", F.floor(F.col(order) / ticks))
    block = [*keys, "_block"]
    known = {c: F.when(F.col(c).isNotNull(), F.col(order)) for c in cols}
    ends = df.groupBy(*block).agg(
        *[F.max_by(c, known[c]).alias(f"_l_{c}") for c in cols], *[F.min_by(c, known[c]).alias(f"_f_{c}") for c in cols]
    )
    before = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(*keys).orderBy(F.desc("_block")).rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select(
        *block, *[F.last(f"_l_{c}", True).over(before).alias(f"_before_{c}") for c in cols],
        *[F.last(f"_f_{c}", True).over(after).alias(f"_after_{c}") for c in cols],
    )
    up_to = Window.partitionBy(*block).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    on_from = Window.partitionBy(*block).orderBy(F.desc(order)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    df = df.withColumns({f"_here_{c}": F.last(c, True).over(up_to) for c in cols})
    df = df.withColumns({f"_next_{c}": F.last(c, True).over(on_from) for c in cols}).join(ends, block)
    filled = {c: F.coalesce(*[f"_{part}_{c}" for part in ("here", "before", "next", "after")]) for c in cols}
    return df.withColumns(filled).drop("_block", *[f"_{part}_{c}" for part in ("here", "before", "next", "after") for c in cols])


def raw_intensity(posture_code: Column, modifier: Column) -> Column:
    """Intensity from posture, else from the intensity modifier (vig*, mod*, light, sedentary)."""
    m = F.lower(F.trim(modifier))
    from_modifier = (
        F.when(m.startswith("vig"), F.lit("vigorous"))
        .when(m.startswith("mod"), F.lit("moderate"))
        .when(m.isin("light", "sedentary"), m)
    )
    return (
        F.when(posture_code.isin(SEDENTARY_POSTURES), F.lit("sedentary"))
        .when(posture_code.isin(LIGHT_POSTURES), F.lit("light"))
        .otherwise(from_modifier)
    )


def truth_intensity(posture_code: Column, modifier: Column) -> Column:
    """Ground-truth intensity: sedentary postures, plain standing and stretching 'light', private
    seconds 'non_codable', else the posture event's own modifier exactly as given."""
    return (
        F.when(posture_code.isin(SEDENTARY_POSTURES), F.lit("sedentary"))
        .when(posture_code.isin(LIGHT_TRUTH_POSTURES), F.lit("light"))
        .when(posture_code == "not_coded", F.lit("non_codable"))
        .otherwise(modifier)
    )


def collapse_mvpa(intensity: Column) -> Column:
    """'moderate' and 'vigorous' become 'mvpa'."""
    return F.when(intensity.isin("moderate", "vigorous"), F.lit("mvpa")).otherwise(intensity)


def sedentary_class(posture_code: Column, activity_code: Column) -> Column:
    """'sed_drive' for sitting while driving or riding; 'sedentary' for other sitting,
    lying and kneeling; 'active' for any other posture; NULL without a posture."""
    return (
        F.when(posture_code.isNull(), F.lit(None).cast("string"))
        .when((posture_code == "sitting") & activity_code.isin(DRIVING_ACTIVITIES), F.lit("sed_drive"))
        .when(posture_code.isin(SEDENTARY_POSTURES), F.lit("sedentary"))
        .otherwise(F.lit("active"))
    )


def work_sector(modifier_3: Column) -> Column:
    """Work sector slug: leading 'SP-' dropped, lower case, spaces and '/' to '_', 'work_' prefix."""
    t = F.regexp_replace(blank_to_null(modifier_3), r"^(?i)sp-\s*", "")
    slug = F.regexp_replace(F.lower(F.trim(t)), r"[\s/]+", "_")
    slug = F.regexp_replace(slug, "hospiltality", "hospitality")
    return F.when(blank_to_null(slug).isNotNull(), F.concat(F.lit("work_"), slug))


def exercise_slug(modifier_1: Column) -> Column:
    """Exercise modifier as a slug: trimmed, white space collapsed, lower case, ' ' and '/' to '-'."""
    return F.translate(F.lower(collapse_spaces(modifier_1)), " /", "--")


def refine_exercise(code: Column, modifier_1: Column) -> Column:
    """'EX-' + the exercise slug for the sport-participation code with a modifier, else the code."""
    m = blank_to_null(modifier_1)
    return F.when((code == SPORT_CODE) & m.isNotNull(), F.concat(F.lit("EX-"), exercise_slug(m))).otherwise(code)


def refine_exercise_raw(code: Column, modifier_1: Column) -> Column:
    """Ground-truth form: 'EX- ' + the modifier as given; unchanged without a modifier."""
    return F.when((code == SPORT_CODE) & modifier_1.isNotNull(), F.concat(F.lit("EX- "), modifier_1)).otherwise(code)


def posture_text(label: Column) -> Column:
    """A posture label's text after its first '-', trimmed; the whole label without '-'."""
    return F.when(label.contains("-"), F.trim(F.regexp_extract(label, r"^[^-]*-(.*)$", 1))).otherwise(label)
