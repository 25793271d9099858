"""Jobs over decoded videos and their frames.

Most read ``sign_videos`` and ``clip_frames``, whose frames have one size. Those that
resize read ``source_videos`` and ``source_frames``, in the sizes they were recorded in.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glosswork.operators import frames as W
from glosswork.operators import records as R
from glosswork.operators import scoring as S
from glosswork.operators import templates as T
from glosswork.operators.medians import approx_channel_median
from glosswork.operators.resizing import resize
from glosswork.session import materialize
from glosswork.sources.tables import clip_frames, sign_records, sign_videos, source_frames, source_videos

SIZE = 6
CROP = 4
WINDOW = 16
STRIDE = 1


def _valid(spark: SparkSession, base_dir: str, frames: DataFrame | None = None) -> DataFrame:
    """Valid frames, lazily; a job that reads them more than once writes them first."""
    return W.valid_frames(clip_frames(spark, base_dir) if frames is None else frames, sign_videos(spark, base_dir))


def _resampled_idx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resampled positions; frame contents are read only to tell which are valid."""
    positions = materialize(_valid(spark, base_dir).select("video_id", "idx", "fps"), "valid-positions")
    return materialize(W.resample_plan(positions), "resampled")


def frame_validation(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-video integrity report of the stored frames.

    A catalogued video without frames is flagged by ``n_rows = 0``. With
    ``out_dir`` the unusable frames (unknown video, null or wrong-length
    ``feat``) are written to ``out_dir/quarantine`` with their reason.
    """
    frames = clip_frames(spark, base_dir)
    videos = sign_videos(spark, base_dir)
    if out_dir is not None:
        W.frame_quarantine(frames, videos).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return W.frame_validation(frames, videos)


def videos_without_frames(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogued videos with no decoded frame."""
    return W.videos_without_frames(sign_videos(spark, base_dir), clip_frames(spark, base_dir))


def media_url_reuse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Media URLs decoded into more than one catalogued video."""
    return W.media_url_reuse(sign_videos(spark, base_dir))


def frame_range_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Largest raw value and scaled range per video."""
    return W.frame_range_check(_valid(spark, base_dir))


def frame_resample(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frames resampled to 16 per second by position."""
    return W.resample(materialize(_valid(spark, base_dir), "valid-frames"))


def channel_permute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frames reordered to channel-major RGB."""
    v = _valid(spark, base_dir)
    return v.select("video_id", "idx", W.channel_permute(
        F.col("feat"), F.col("height"), F.col("width"), F.col("channels")).alias("feat"))


def conditional_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frames divided by 255 when their maximum exceeds 1."""
    v = _valid(spark, base_dir)
    return v.select("video_id", "idx", W.conditional_scale(F.col("feat")).alias("feat"))


def center_crop(spark: SparkSession, base_dir: str) -> DataFrame:
    """Centred 4 x 4 crop of every channel-major frame."""
    v = _valid(spark, base_dir)
    return v.select("video_id", "idx", W.crop_stored(
        F.col("feat"), F.col("height"), F.col("width"), F.col("channels"), CROP).alias("feat"))


def channel_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Channel-major frames normalised to (x - 0.5) / 1 with three channels."""
    v = _valid(spark, base_dir)
    rgb = W.channel_permute(F.col("feat"), F.col("height"), F.col("width"), F.col("channels"))
    return v.select("video_id", "idx", W.channel_normalize(
        rgb, F.col("channels"), F.col("height") * F.col("width")).alias("feat"))


def frame_preprocess(spark: SparkSession, base_dir: str, frames: DataFrame | None = None) -> DataFrame:
    """Whole per-frame preparation: 48 normalised values per frame.

    ``frames`` from ``sources.frame_store`` take the place of the folder's and are not shuffled.
    """
    v = _valid(spark, base_dir, frames)
    return v.select("video_id", "idx", W.preprocess(
        F.col("feat"), F.col("height"), F.col("width"), F.col("channels"), CROP).alias("feat"))


def sliding_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """16-frame windows of resampled positions, stride 1, padded and clamped."""
    plan = _resampled_idx(spark, base_dir)
    return W.sliding_windows(plan, "idx", WINDOW, STRIDE)


def window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resampled frames, windows and padding per video."""
    return W.window_counts(_resampled_idx(spark, base_dir), WINDOW, STRIDE)


def approx_frame_median(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median of raw values per video and channel."""
    return approx_channel_median(_valid(spark, base_dir))


def preprocessed_frames(valid: DataFrame) -> DataFrame:
    """Valid frames replaced by their 48 preprocessed values."""
    return valid.select("video_id", "idx", "fps", W.preprocess(
        F.col("feat"), F.col("height"), F.col("width"), F.col("channels"), CROP).alias("feat"))


def clip_windows(frames: DataFrame, videos: DataFrame, per_video: DataFrame | None = None,
                 ordered: bool = False) -> DataFrame:
    """Windows of preprocessed frames for every video.

    Frames are preprocessed before resampling (it is per frame and the
    resampler only copies frames), so upsampled copies are not
    preprocessed twice. Frames that the resampler passes over are left out
    before that. Windows are planned on positions alone; frame
    contents join the plan at the end. Columns of ``per_video`` (one row per
    ``video_id``) are added to each of the video's windows. ``ordered`` is as
    for ``cut_windows``.
    """
    valid = W.valid_frames(frames, videos, W.TARGET_FPS)
    return windows_of(materialize(preprocessed_frames(valid), "prepared"), per_video, ordered)


def windows_of(prepared: DataFrame, per_video: DataFrame | None = None, ordered: bool = False) -> DataFrame:
    """Windows of stored, preprocessed frames; see :func:`clip_windows`."""
    plan = materialize(W.resample_plan(prepared.select("video_id", "idx", "fps")), "resampled")
    slots = W.window_slots(plan, WINDOW)
    contents = prepared.select("video_id", F.col("idx").alias("src_idx"), "feat")
    blocks = None if per_video is None else W.window_blocks(plan).join(per_video, "video_id")
    return W.cut_windows(slots.join(contents, ["video_id", "src_idx"]), "feat", WINDOW, STRIDE,
                         ordered=ordered, per_block=blocks).drop("_b")


def frame_resize(spark: SparkSession, base_dir: str, size: int = SIZE) -> DataFrame:
    """Frames of videos of any size, brought to ``size`` x ``size`` and scaled to 0..1."""
    valid = W.valid_frames(source_frames(spark, base_dir), source_videos(spark, base_dir))
    return resize(valid, size).select("video_id", "idx", "feat")


def clip_windows_job(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                     frames: DataFrame | None = None) -> DataFrame:
    """Whole video job: validate, resample, preprocess and cut 16-frame windows.

    Frames that cannot be used go to a quarantine table and catalogued
    videos without a usable frame are reported, next to the windows, which
    are written grouped by video when ``out_dir`` is given. ``frames`` is as for
    ``frame_preprocess``.
    """
    frames = clip_frames(spark, base_dir) if frames is None else frames
    videos = sign_videos(spark, base_dir)
    # In ranges of (video_id, clip), each video's windows are written in sorted
    # runs while a very long video is split over several tasks.
    windows = clip_windows(frames, videos, ordered=out_dir is not None)
    if out_dir is None:
        return windows
    W.frame_quarantine(frames, videos).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    windows.write.mode("overwrite").parquet(f"{out_dir}/windows")
    written = spark.read.parquet(f"{out_dir}/windows")
    usable = written.select("video_id").distinct()
    (videos.join(usable, "video_id", "left_anti").select("video_id", "url")
     .write.mode("overwrite").parquet(f"{out_dir}/videos_without_valid_frames"))
    return written


def window_scores(spark: SparkSession, base_dir: str, make_model: Callable[[], Callable] | None = None,
                  n_frames: int = 16, n_values: int = 48) -> DataFrame:
    """Logits, and embeddings if the model has them, of every window.

    ``make_model`` builds the caller's model once per worker (see
    ``score_windows``); by default a fixed linear model stands in.
    """
    windows = clip_windows(clip_frames(spark, base_dir), sign_videos(spark, base_dir))
    return S.score_windows(windows, make_model, n_frames, n_values)


def sign_timeline(spark: SparkSession, base_dir: str, make_model: Callable[[], Callable] | None = None) -> DataFrame:
    """Signs recognised along each video: runs of windows with the same top class.

    ``make_model`` builds the caller's model, as for ``window_scores``. Each
    segment has its first and last clip, their mid-points, the class and its
    largest logit. The winning classes are written once, since merging reads
    them several times and the model is the costly part.
    """
    windows = clip_windows(clip_frames(spark, base_dir), sign_videos(spark, base_dir))
    tops = materialize(S.top_classes(windows, make_model), "top-classes")
    return materialize(S.timeline(tops), "timeline").select(
        "video_id", "first_clip", "last_clip", "t_from", "t_to", "class_id", "peak")


def glosses_by_url(lines: DataFrame) -> DataFrame:
    """``(url, glosses)``: the distinct glosses that clean records give each media URL, sorted."""
    return (R.with_gloss(R.clean_records(lines)).where((F.col("gloss") != "") & F.col("video").isNotNull())
            .groupBy(F.col("video").alias("url")).agg(F.sort_array(F.collect_set("gloss")).alias("glosses")))


def labelled_clips_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Training clips: every window of preprocessed frames with the glosses of its video.

    A video's glosses are those of all clean records that name its media URL,
    sorted; a video that no record names has none. With ``out_dir`` the
    labelled windows, the bad record lines and the unusable frames are written.
    """
    frames, videos, lines = clip_frames(spark, base_dir), sign_videos(spark, base_dir), sign_records(spark, base_dir)
    named = glosses_by_url(lines)
    windows = clip_windows(frames, videos, videos.select("video_id", "url").join(named, "url").drop("url"))
    labelled = windows.select("video_id", "clip", "t_beg", "t_mid",
                              F.coalesce("glosses", F.array().cast("array<string>")).alias("glosses"), "frames")
    if out_dir is None:
        return labelled
    R.quarantine(lines).write.mode("overwrite").parquet(f"{out_dir}/bad_lines")
    W.frame_quarantine(frames, videos).write.mode("overwrite").parquet(f"{out_dir}/bad_frames")
    labelled.write.mode("overwrite").parquet(f"{out_dir}/clips")
    return spark.read.parquet(f"{out_dir}/clips")


def dataset_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category, how many backup lines survive each step up to a video with usable frames."""
    videos = sign_videos(spark, base_dir)
    usable = W.valid_frames(clip_frames(spark, base_dir), videos).select("video_id").distinct()
    return R.dataset_coverage(sign_records(spark, base_dir), videos, usable)


def gloss_recognition_job(spark: SparkSession, base_dir: str, make_model: Callable[[], Callable] | None = None,
                          out_dir: str | None = None) -> DataFrame:
    """Learn each recorded sign from its videos, and name the sign in the videos without a record.

    Videos are brought to one size first. Those whose media URL has a gloss in the
    backup lines teach its template, the mean vector of all their windows. Each
    window of the other videos gets the nearest template, its distance and its
    glosses. ``make_model`` builds the caller's model from windows to vectors (see
    ``window_vectors``). With ``out_dir`` the templates are written as a table.
    """
    videos = source_videos(spark, base_dir).where("fps > 0")
    sized = resize(W.valid_frames(source_frames(spark, base_dir), videos), SIZE)
    cropped = W.center_crop(F.col("feat"), F.col("height"), F.col("width"), F.col("channels"), CROP)
    prepared = materialize(sized.select("video_id", "idx", "fps", "channels", cropped.alias("feat")).select(
        "video_id", "idx", "fps", W.channel_normalize(F.col("feat"), F.col("channels"), F.lit(CROP * CROP)).alias("feat")), "prepared")
    named = materialize(glosses_by_url(sign_records(spark, base_dir)), "glosses")
    per_video = videos.select("video_id", "url").join(named.select("url", F.lit(True).alias("labelled")), "url", "left")
    vectors = materialize(T.window_vectors(windows_of(prepared, per_video), make_model), "vectors")
    templates = T.learn_templates(vectors.where("labelled")).join(named, "url")
    if out_dir is not None:
        templates.write.mode("overwrite").parquet(f"{out_dir}/templates")
        templates = spark.read.parquet(f"{out_dir}/templates")
    found = T.nearest_template(vectors.where("labelled IS NULL"), templates.select("url", "template"))
    return (found.join(named.withColumnRenamed("url", "sign_url"), "sign_url", "left")
            .select("video_id", "clip", "t_mid", "sign_url", "distance",
                    F.coalesce("glosses", F.array().cast("array<string>")).alias("glosses")))
