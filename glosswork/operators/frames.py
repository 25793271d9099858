"""Frame operators over ``clip_frames(video_id, idx, feat)``.

Frames are stored flattened row, column, channel with channels B, G, R.
One recording can hold a large share of all frames, so nothing here puts a
whole video into one task: per-frame transforms are row-local, validation
groups by ``(video_id, idx)``, and the per-video rank and forward fill that
resampling needs are computed in fixed-size position blocks with a small
per-block carry table (see :func:`block_rank` and :func:`next_present`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TARGET_FPS = 16.0
FPS_TOLERANCE = 0.01
BLOCK = 4096          # positions of a video that one task handles together
WINDOW_BLOCK = 256    # frames whose windows are cut from one list in memory

#: Column with the block of a frame's position; a stored frame table has it already.
BLOCK_COLUMN = "_blk"

VIDEO_ATTRS = ("fps", "height", "width", "channels")


def block_of(pos: str | Column, block: int = BLOCK) -> Column:
    """Number of the block that holds position ``pos``."""
    return F.floor((F.col(pos) if isinstance(pos, str) else pos) / block)


def join_per_video(rows: DataFrame, per_video: DataFrame, how: str = "inner", block: int = BLOCK) -> DataFrame:
    """Join per-frame rows with a one-row-per-video table, block by block.

    The video's row is repeated for each block of positions that its frames
    fill, so a long video is joined in as many tasks as it has blocks. The
    rows keep their block number as ``_blk`` and stay together by it, so a
    later grouping by position needs no second shuffle. The join always
    shuffles by block: a broadcast would leave that grouping to the few tasks
    of the smaller side. Rows of a stored frame table already lie by block, and
    stay where they are.
    """
    stored = BLOCK_COLUMN in rows.columns and block == BLOCK
    placed = rows if stored else rows.withColumn(BLOCK_COLUMN, block_of("idx", block))
    filled = placed.select("video_id", "_blk").distinct().join(per_video, "video_id")
    return placed.join(filled.hint("shuffle_hash"), ["video_id", "_blk"], how)


def frame_size(h: Column, w: Column, c: Column) -> Column:
    return h * w * c


def valid_frames(frames: DataFrame, videos: DataFrame, fps: float | None = None) -> DataFrame:
    """Frames fit for use, one per position.

    Keeps rows of catalogued videos with a non-null ``feat`` of length
    height x width x channels; identical copies of a row count once and a
    position whose copies differ is dropped. With ``fps``, most frames that
    :func:`resample_plan` passes over at that rate are left out as well; the
    plan of the others is the same.
    """
    j = join_per_video(frames, videos.select("video_id", *VIDEO_ATTRS))
    # As a difference, the length is no join key; frames stay dealt by block.
    ok = j.where(F.col("feat").isNotNull()
                 & (F.size("feat") - frame_size(F.col("height"), F.col("width"), F.col("channels")) == 0))
    place = ["video_id", "_blk"]
    if fps is not None:
        # As a grouping key before idx, the output position costs no sort of its own below.
        moved = F.floor(F.try_divide(F.col("idx") * fps, F.col("fps")) + 0.5)
        ok = ok.withColumn("_out", F.when(F.abs(F.col("fps") - fps) <= FPS_TOLERANCE, F.col("idx")).otherwise(moved))
        place.append("_out")
    per_pos = ok.groupBy(*place, "idx", *VIDEO_ATTRS).agg(
        F.min("feat").alias("feat"), F.max("feat").alias("_other"))
    valid = per_pos.where(F.col("feat") == F.col("_other")).drop("_other")
    if fps is not None:
        # An output position shows the last frame that falls on it.
        valid = valid.withColumn("_last", F.max("idx").over(Window.partitionBy(*place))).where("idx = _last")
    return valid.drop("_blk", "_out", "_last")


def frame_quarantine(frames: DataFrame, videos: DataFrame) -> DataFrame:
    """Stored frames that cannot be used, with the reason."""
    v = videos.select("video_id", "height", "width", "channels", F.lit(True).alias("_known"))
    j = join_per_video(frames, v, "left")
    reason = (F.when(F.col("_known").isNull(), "unknown_video")
              .when(F.col("feat").isNull(), "null_feat")
              .when(F.size("feat") != frame_size(F.col("height"), F.col("width"), F.col("channels")),
                    "bad_length"))
    return j.select("video_id", "idx", "feat", reason.alias("reason")).where(F.col("reason").isNotNull())


def frame_validation(frames: DataFrame, videos: DataFrame) -> DataFrame:
    """Per-video integrity report of the stored frames."""
    v = videos.select("video_id", "height", "width", "channels", "n_frames")
    # Only each frame's length and maximum are joined, not its contents.
    stored = [c for c in frames.columns if c == BLOCK_COLUMN]
    measured = frames.select("video_id", "idx", *stored, F.array_max("feat").alias("_max"),
                             F.when(F.col("feat").isNotNull(), F.size("feat")).alias("_size"))
    j = join_per_video(measured, v.select("video_id", "height", "width", "channels"), "left")
    expected = frame_size(F.col("height"), F.col("width"), F.col("channels"))
    bad = F.col("height").isNull() | (F.col("_size").isNotNull() & (F.col("_size") != expected))
    stats = j.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("idx").alias("n_positions"),
        (F.max("idx") - F.min("idx") + 1).alias("_span"),
        F.count_if(F.col("_size").isNull()).alias("n_null"),
        F.count_if(bad).alias("n_bad_length"),
        F.max("_max").alias("max_value"))
    out = stats.join(v.select("video_id", "n_frames", F.lit(True).alias("_cat")), "video_id", "full")
    zero = F.lit(0).cast("bigint")
    n_pos = F.coalesce("n_positions", zero)
    return out.select(
        "video_id",
        F.coalesce("n_rows", zero).alias("n_rows"),
        n_pos.alias("n_positions"),
        (F.coalesce("n_rows", zero) - n_pos).alias("n_repeated"),
        F.coalesce(F.col("_span") - F.col("n_positions"), zero).alias("n_gaps"),
        F.coalesce("n_null", zero).alias("n_null"),
        F.coalesce("n_bad_length", zero).alias("n_bad_length"),
        F.col("max_value").cast("float").alias("max_value"),
        F.coalesce("_cat", F.lit(False)).alias("in_catalog"),
        (F.col("n_frames").isNull() | (F.col("n_frames") == n_pos)).alias("declared_ok"))


def videos_without_frames(videos: DataFrame, frames: DataFrame) -> DataFrame:
    """Catalogued videos with no stored frame at all."""
    have = frames.select("video_id").distinct()
    return videos.join(have, "video_id", "left_anti").select("video_id", "url")


def media_url_reuse(videos: DataFrame) -> DataFrame:
    """Media URLs that more than one catalogued video decodes from."""
    return (videos.groupBy("url")
            .agg(F.count_distinct("video_id").alias("n_videos"),
                 F.array_sort(F.collect_set("video_id")).alias("video_ids"))
            .where(F.col("n_videos") > 1))


# ---------------------------------------------------------------------------
# Per-frame transforms (row-local, no shuffle)


def frame_max(feat: Column) -> Column:
    return F.array_max(feat)


def conditional_scale(feat: Column) -> Column:
    """Divide by 255 only when the frame's maximum exceeds 1."""
    return F.when(F.array_max(feat) > 1,
                  F.transform(feat, lambda x: (x / 255).cast("float"))).otherwise(feat)


def channel_permute(feat: Column, height: Column, width: Column, channels: Column) -> Column:
    """Row-column-channel BGR to channel-row-column RGB; grey unchanged."""
    hw = height * width
    rgb = F.transform(
        F.sequence(F.lit(0), hw * 3 - 1),
        lambda i: F.element_at(feat, (i % hw) * 3 + (2 - F.floor(i / hw).cast("int")) + 1))
    return F.when(channels == 3, rgb).otherwise(feat)


def _crop_source(i: Column, height: Column, width: Column, crop: int) -> tuple[Column, Column]:
    """Plane index and (row, column) offset in the plane of output value ``i`` of a crop."""
    cc = crop * crop
    q = F.floor(i / cc).cast("int")
    r = F.floor((i % cc) / crop).cast("int") + F.floor((height - crop) / 2).cast("int")
    c = (i % crop).cast("int") + F.floor((width - crop) / 2).cast("int")
    return q, r * width + c


def center_crop(feat: Column, height: Column, width: Column, channels: Column, crop: int) -> Column:
    """Centred ``crop`` x ``crop`` square of every channel of a channel-major frame."""
    def pick(i: Column) -> Column:
        q, rc = _crop_source(i, height, width, crop)
        return F.element_at(feat, q * height * width + rc + 1)

    return F.transform(F.sequence(F.lit(0), channels * crop * crop - 1), pick)


def crop_stored(feat: Column, height: Column, width: Column, channels: Column, crop: int) -> Column:
    """Centre crop of a stored (row, column, BGR) frame, output channel-major RGB.

    Same values as :func:`center_crop` of :func:`channel_permute`, read
    straight from the stored layout in one pass.
    """
    def pick(i: Column) -> Column:
        q, rc = _crop_source(i, height, width, crop)
        src = F.when(channels == 3, rc * 3 + (2 - q)).otherwise(rc)
        return F.element_at(feat, src + 1)

    return F.transform(F.sequence(F.lit(0), channels * crop * crop - 1), pick)


def channel_normalize(feat: Column, channels: Column, plane: Column, mean=(0.5, 0.5, 0.5),
                      std=(1.0, 1.0, 1.0)) -> Column:
    """``(x - mean) / std`` per channel of a channel-major frame, three channels out.

    ``plane`` is the number of values per channel (height x width). A
    one-channel frame is repeated to three first; any other channel count
    fails the job, as the scorer needs exactly three. The lambda refers only
    to its element, its index and plain columns, so the input array is
    built once per frame.
    """
    three = F.when(channels == 1, F.concat(feat, feat, feat)).otherwise(feat)
    checked = F.when((channels == 1) | (channels == 3), three).otherwise(
        F.raise_error(F.lit("frames must have one or three channels")))
    means = F.array(*[F.lit(float(m)) for m in mean])
    stds = F.array(*[F.lit(float(s)) for s in std])
    return F.transform(
        checked,
        lambda x, i: ((x - F.get(means, F.floor(i / plane).cast("int")))
                      / F.get(stds, F.floor(i / plane).cast("int"))).cast("float"))


def preprocess(feat: Column, height: Column, width: Column, channels: Column,
               crop: int = 4, mean=(0.5, 0.5, 0.5), std=(1.0, 1.0, 1.0)) -> Column:
    """Reorder to RGB, scale conditionally, crop the centre, normalise.

    Each row of the crop is read straight from the stored frame: its values of one
    channel lie ``channels`` places apart, the last channel stored being R.
    They are divided by 255 when the frame's maximum exceeds 1, then
    ``(x - mean[q]) / std[q]``. Chaining the steps as nested array functions would
    instead rebuild each inner array once per element of the outer one. A grey
    frame reads its single plane for all three channels.
    """
    top = F.floor((height - crop) / 2).cast("int")
    left = F.floor((width - crop) / 2).cast("int")

    def plane(q: int, scaled: bool) -> Column:
        def value(at: Column) -> Column:
            x = F.element_at(feat, at)
            x = (x / 255).cast("float") if scaled else x
            return ((x - float(mean[q])) / float(std[q])).cast("float")

        def row(r: Column) -> Column:
            first = ((r + top) * width + left) * channels + F.when(channels == 3, 3 - q).otherwise(1)
            return F.transform(F.sequence(first, first + channels * (crop - 1), channels), value)

        return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(crop - 1)), row))

    def values(scaled: bool) -> Column:
        return F.concat(*(plane(q, scaled) for q in range(3)))

    known = (channels == 1) | (channels == 3)
    # The maximum is taken once per frame, outside the loop over its values.
    return (F.when(~known, F.raise_error(F.lit("frames must have one or three channels")))
            .when(F.array_max(feat) > 1, values(True)).otherwise(values(False)))


# ---------------------------------------------------------------------------
# Per-video scans in blocks


def block_rank(df: DataFrame, group: str, pos: str, name: str = "rank",
               block: int = BLOCK, total: str | None = None) -> DataFrame:
    """0-based rank of ``pos`` within ``group`` (``pos`` unique per group).

    Rows are ranked inside blocks of ``block`` positions; a per-block count
    table (one row per block) gives each block its offset. No task sees more
    than one block of rows, however long a group is. ``total`` names a column
    for the number of rows of the group.
    """
    b = df.withColumn("_blk", block_of(pos, block))
    counts = b.groupBy(group, "_blk").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_off", F.coalesce(F.sum("_n").over(
            Window.partitionBy(group).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)))
    extra = [] if total is None else [F.sum("_n").over(Window.partitionBy(group)).alias(total)]
    inner = Window.partitionBy(group, "_blk").orderBy(pos)
    return (b.join(offsets.select(group, "_blk", "_off", *extra), [group, "_blk"])
            .withColumn(name, (F.col("_off") + F.row_number().over(inner) - 1).cast("int"))
            .drop("_blk", "_off"))


def next_present(df: DataFrame, group: str, pos: str, name: str = "next",
                 block: int = BLOCK) -> DataFrame:
    """The next larger ``pos`` of the same group (null for the last)."""
    b = df.withColumn("_blk", block_of(pos, block))
    firsts = b.groupBy(group, "_blk").agg(F.min(pos).alias("_first"))
    carry = firsts.withColumn(
        "_carry", F.lead("_first").over(Window.partitionBy(group).orderBy("_blk")))
    inner = Window.partitionBy(group, "_blk").orderBy(pos)
    return (b.join(carry.select(group, "_blk", "_carry"), [group, "_blk"])
            .withColumn(name, F.coalesce(F.lead(pos).over(inner), F.col("_carry")))
            .drop("_blk", "_carry"))


def resample_plan(valid: DataFrame, fps: float = TARGET_FPS, block: int = BLOCK) -> DataFrame:
    """Output positions of each video at ``fps``: ``(video_id, idx, src_idx)``.

    A video within 0.01 of the target keeps its positions. Otherwise input
    position p maps to o = floor(p * fps / f + 1/2); output k takes the
    largest input position whose o <= k, for k = 0 .. max o.
    """
    keep = F.abs(F.col("fps") - fps) <= FPS_TOLERANCE
    same = valid.where(keep).select("video_id", "idx", F.col("idx").alias("src_idx"))
    moved = valid.where(~keep).select(
        "video_id", "idx", F.floor(F.col("idx") * fps / F.col("fps") + 0.5).cast("int").alias("o"))
    last_in = moved.groupBy("video_id", "o").agg(F.max("idx").alias("src_idx"))
    spans = next_present(last_in, "video_id", "o", "_next", block)
    filled = spans.select(
        "video_id", "src_idx",
        F.explode(F.sequence("o", F.coalesce(F.col("_next") - 1, F.col("o")))).alias("idx"))
    return same.unionByName(filled.select("video_id", "idx", "src_idx"))


def resample(valid: DataFrame, payload: str = "feat", fps: float = TARGET_FPS,
             block: int = BLOCK) -> DataFrame:
    """Resampled frames ``(video_id, idx, src_idx, <payload>)``."""
    plan = resample_plan(valid, fps, block)
    src = valid.select("video_id", F.col("idx").alias("src_idx"), payload)
    return plan.join(src, ["video_id", "src_idx"]).select("video_id", "idx", "src_idx", payload)


# ---------------------------------------------------------------------------
# Sliding windows


def window_counts(resampled: DataFrame, n: int = 16, stride: int = 1) -> DataFrame:
    """Frames after resampling, number of windows and padding per video."""
    t = resampled.groupBy("video_id").agg(F.count(F.lit(1)).alias("n_frames"))
    big_n = F.greatest(F.col("n_frames"), F.lit(n))
    return t.select("video_id", "n_frames",
                    (F.ceil((big_n - n) / stride) + 1).cast("bigint").alias("clips"),
                    (F.col("n_frames") < n).alias("padded"))


def window_slots(resampled: DataFrame, n: int = 16, block: int = WINDOW_BLOCK) -> DataFrame:
    """Place every frame in the blocks whose windows hold it.

    Adds the frame's rank ``_r`` in its video, the video's number of frames
    ``_t`` and the block ``_b``. Block b builds the windows that begin at ranks
    b * block and up, so only the first ``n - 1`` frames of a block also go to
    the block before (or to several, if blocks are shorter than windows).
    """
    ranked = block_rank(resampled, "video_id", "idx", "_r", total="_t")
    first = F.greatest(F.lit(0), block_of(F.col("_r") - (n - 1), block))
    return ranked.withColumn("_b", F.explode(F.sequence(first, block_of("_r", block))))


def window_blocks(resampled: DataFrame, block: int = WINDOW_BLOCK) -> DataFrame:
    """Blocks ``_b`` that :func:`window_slots` fills in each video, from its number of frames alone."""
    counts = resampled.groupBy("video_id").agg(F.count(F.lit(1)).alias("_t"))
    return counts.select("video_id", F.explode(F.sequence(F.lit(0).cast("bigint"), block_of(F.col("_t") - 1, block))).alias("_b"))


def cut_windows(slots: DataFrame, payload: str, n: int = 16, stride: int = 1,
                block: int = WINDOW_BLOCK, out: str = "frames", ordered: bool = False,
                per_block: DataFrame | None = None) -> DataFrame:
    """Windows of the placed frames, built inside each block; keeps the block ``_b``.

    A window is the frame it begins at and the ``n - 1`` after it. The last
    window is moved back to end at the last frame, and the last frame of a
    short video fills up its only window. Each block's frames are put in order
    once, and its windows are slices of that list. With ``ordered``, partitions
    are ranges of (video, clip), each in order. Columns of ``per_block`` (by
    ``video_id`` and ``_b``) are added to the block's windows.
    """
    if ordered:
        # Done before the cut, this moves and sorts each frame once, not with each of its n windows.
        slots = slots.repartitionByRange("video_id", "_b")
    frames = F.sort_array(F.collect_list(F.struct("_r", F.col(payload).alias("_p"))))
    held = slots.groupBy("video_id", "_b").agg(frames.alias("_held"), F.max("_t").alias("_t"))
    added = []
    if per_block is not None:
        # Joined to the block's one list of frames, not to each of its windows.
        held = held.join(per_block, ["video_id", "_b"], "left")
        added = [c for c in per_block.columns if c not in ("video_id", "_b")]
    if ordered:
        held = held.sortWithinPartitions("video_id", "_b")
    low = F.col("_b") * block
    last_start = F.greatest(F.col("_t"), F.lit(n)) - n
    high = F.least(low + block - 1, last_start)
    list_ = F.col("_held._p")
    missing = F.greatest(n - F.size("_held"), F.lit(0))
    begins = F.filter(F.sequence(low, high), lambda r: (r % stride == 0) | (r == last_start))
    return (held.where(low <= last_start)
            .select("video_id", "_b", F.concat(list_, F.array_repeat(F.element_at(list_, -1), missing)).alias("_list"),
                    begins.alias("_begins"), *added)
            .select("video_id", "_b", "_list", F.explode("_begins").alias("_r"), *added)
            .select("video_id", "_b", F.ceil(F.col("_r") / stride).cast("int").alias("clip"),
                    F.col("_r").cast("int").alias("t_beg"), (F.col("_r") + n / 2).cast("double").alias("t_mid"),
                    F.slice("_list", (F.col("_r") - low + 1).cast("int"), n).alias(out), *added))


def sliding_windows(resampled: DataFrame, payload: str = "idx", n: int = 16, stride: int = 1,
                    block: int = WINDOW_BLOCK, out: str = "frames") -> DataFrame:
    """One row per (video_id, clip): start, mid-point and the clip's payloads."""
    return cut_windows(window_slots(resampled, n, block), payload, n, stride, block, out).drop("_b")


# ---------------------------------------------------------------------------
# Value statistics


def frame_range_check(valid: DataFrame) -> DataFrame:
    """Largest raw value and range after conditional scaling, per video."""
    m = F.array_max("feat")
    lo = F.array_min("feat")
    scaled_max = F.when(m > 1, (m / 255).cast("float")).otherwise(m)
    scaled_min = F.when(m > 1, (lo / 255).cast("float")).otherwise(lo)
    per = valid.select("video_id", m.alias("_m"), scaled_max.alias("_smax"), scaled_min.alias("_smin"))
    return per.groupBy("video_id").agg(
        F.max("_m").cast("double").alias("raw_max"),
        F.max("_smax").cast("double").alias("scaled_max"),
        ((F.max("_smax") <= 1) & (F.min("_smin") >= 0)).alias("in_range"))
