"""Compare the profile image reports with a pure-Python reference parser."""

import random
import statistics
from itertools import product

from tests.brute_force import group_by, parse_image
from tests.odd_tables import encoded
from tests.support import assert_same_rows, read_records
from tillworks import queries
from tillworks.plans import profiles
from tillworks.sources.files import create_local_dataframe
from tillworks.sources.schemas import PERSON_PROFILES


def read_profile_images(data_dir):
    rows = read_records(data_dir, "person_profiles")
    return [
        (profile, parse_image((profile["image"] or {}).get("data"))) for profile in rows
    ]


def test_every_profile_has_image_header_or_error(spark, data_dir):
    expected = [
        (row["record_id"], *image.header, image.error)
        for row, image in read_profile_images(data_dir)
    ]
    assert_same_rows(queries.image_headers(spark, data_dir), expected)


def test_formats_are_summarised_by_state(spark, data_dir):
    headers = [
        ((row["address"] or {}).get("state"), *image.header)
        for row, image in read_profile_images(data_dir)
    ]
    expected = []
    for (state, magic), group in group_by(headers, lambda header: header[:2]).items():
        _, _, widths, heights, maxvals = zip(*group)
        metrics = (None, None, None, 0)
        if magic is not None:
            avg_pixels = statistics.fmean(
                width * height for width, height in zip(widths, heights)
            )
            metrics = (
                max(widths),
                max(heights),
                avg_pixels,
                sum(maxval > 255 for maxval in maxvals),
            )
        expected.append((state, magic, len(group), *metrics))
    assert_same_rows(queries.image_format_summary(spark, data_dir), expected)


def test_payload_size_is_validated_against_header(spark, data_dir):
    expected = []
    for profile, (_, (magic, width, height, maxval), payload) in read_profile_images(
        data_dir
    ):
        actual_bytes = len(payload)
        if magic not in ("P5", "P6") or min(width, height, maxval) < 1:
            continue
        if max(width, height) <= 100_000 and maxval <= 65_535:
            expected_bytes = (
                width
                * height
                * (3 if magic == "P6" else 1)
                * (2 if maxval > 255 else 1)
            )
            mismatch_status = (
                "truncated" if actual_bytes < expected_bytes else "oversized"
            )
            status = "complete" if actual_bytes == expected_bytes else mismatch_status
            expected.append(
                (profile["record_id"], magic, expected_bytes, actual_bytes, status)
            )
    assert_same_rows(queries.image_payload_check(spark, data_dir), expected)


def reference_thumbnail(image):
    _, (magic, width, height, maxval), payload = image
    if (
        magic not in ("P2", "P3", "P5", "P6")
        or min(width, height, maxval) < 1
        or max(width, height) > 100_000
        or maxval > 65_535
    ):
        return "unreadable", None, None
    channels = 3 if magic in ("P3", "P6") else 1
    sample_bytes = 2 if maxval > 255 else 1
    if magic in ("P2", "P3"):
        samples = [
            int(token) if token.isdigit() else maxval + 1 for token in payload.split()
        ]
    else:
        samples = [
            int.from_bytes(payload[i : i + sample_bytes])
            for i in range(0, len(payload) - sample_bytes + 1, sample_bytes)
        ]
    samples = samples[: width * height * channels]
    if len(samples) < width * height * channels or max(samples) > maxval:
        return "bad_pixels", None, None

    def get_overlapping_cells(pixel, length):
        return [
            i
            for i in range(8)
            if i * length < 8 * (pixel + 1) and 8 * pixel < (i + 1) * length
        ]

    samples_by_cell = {cell: [] for cell in product(range(8), repeat=2)}
    for sample, (y, x, _) in zip(
        samples, product(range(height), range(width), range(channels))
    ):
        for cell in product(
            get_overlapping_cells(y, height), get_overlapping_cells(x, width)
        ):
            samples_by_cell[cell].append(sample)
    return (
        "ok",
        statistics.fmean(samples) / maxval,
        [
            255 * sum(cell_samples) // (len(cell_samples) * maxval)
            for cell_samples in samples_by_cell.values()
        ],
    )


def test_every_profile_is_written_with_thumbnail_or_error_status(
    spark, data_dir, tmp_path
):
    expected = [
        (row["record_id"], *reference_thumbnail(image))
        for row, image in read_profile_images(data_dir)
    ]
    assert_same_rows(
        queries.profile_thumbnail_job(spark, data_dir, f"{tmp_path}/out"), expected
    )
    output_rows = (
        spark.read.schema(PERSON_PROFILES).json(f"{tmp_path}/out").toArrow().to_pylist()
    )
    assert {row["record_id"]: row for row in output_rows} == {
        row["record_id"]: row | {"image": None}
        for row, _ in read_profile_images(data_dir)
    }


def test_thumbnails_match_reference_for_all_formats_and_small_sizes(spark):
    rng = random.Random(8)
    raw_images = [
        b"P2 2 1 9 " + samples
        for samples in (b"1", b"1 10", b"1 x 2", b"1 -0", b"1 2 x", b" 0000000009\n0")
    ]
    for magic, maxval, width, height in product(
        (2, 3, 5, 6), (200, 255, 256), (1, 3, 8, 13), (1, 9, 16)
    ):
        samples = rng.choices(range(maxval + 1), k=width * height * 3)
        raster = b"".join(
            b"%d\t" % sample if magic < 4 else sample.to_bytes(1 + maxval // 256)
            for sample in samples
        )
        raw_images.append(b"P%d %d %d %d\n" % (magic, width, height, maxval) + raster)
    encoded_images = list(map(encoded, raw_images))
    images_df = create_local_dataframe(
        spark,
        enumerate({"data": image} for image in encoded_images),
        "id int, image struct<data: string>",
    )
    expected = [
        (i, *reference_thumbnail(parse_image(image)))
        for i, image in enumerate(encoded_images)
    ]
    assert_same_rows(profiles.with_thumbnails(images_df), expected)


def make_incomplete_profiles_df(spark):
    address = {"street_address": "", "city": "Ely", "postal_code": 0}
    phones = [{"type": "home", "number": "1"}, None, {}, {"number": ""}]
    rows = [
        (1, "Zoë", "", False, 0, address, phones, {}),
        (2, None, "Li", True, 4, None, [], None),
    ]
    return create_local_dataframe(spark, rows, PERSON_PROFILES)


def test_missing_fields_exclude_empty_values_and_children_of_null_structs(spark):
    first_profile_null_counts = {
        "address.state": 1,
        "phone_numbers[]": 1,
        "phone_numbers[].type": 2,
        "phone_numbers[].number": 1,
        "image.data": 1,
    }
    expected = [(1, *item) for item in first_profile_null_counts.items()] + [
        (2, path, 1) for path in ("first_name", "address", "image")
    ]
    assert_same_rows(
        profiles.find_missing_fields(make_incomplete_profiles_df(spark)), expected
    )


def test_explode_phones_keeps_all_entries_and_profiles_without_phones(spark):
    phones = [("home", "1"), (None, None), (None, None), (None, "")]
    expected = [
        (1, position, "Zoë", "", "Ely", None, 0, *phone)
        for position, phone in enumerate(phones, 1)
    ]
    assert_same_rows(
        profiles.explode_phones(make_incomplete_profiles_df(spark)),
        [*expected, (2, 0, None, "Li", *[None] * 5)],
    )
