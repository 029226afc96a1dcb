"""Channel statistics against all pixels at once."""

from __future__ import annotations

import numpy as np
import pytest

from tensorweave.plans.images import valid_folder_images
from tensorweave.plans.statistics import channel_statistics_table
from tensorweave.session import read_table


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_channel_statistics(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    pixels = {"folder": [[], [], []], "colour": [[], [], []], "grey": [[]]}
    for r in valid_folder_images(spark, data_dir).where("split = 'train'").collect():
        for c, plane in enumerate(np.frombuffer(r.data, np.uint8).reshape(-1, 3).T):
            pixels["folder"][c].append(plane)
    for r in read_table(spark, data_dir, "colour_records").where("split = 'train' and label between 0 and 9 and octet_length(pixels) = 3072").collect():
        for c, plane in enumerate(np.frombuffer(r.pixels, np.uint8).reshape(3, -1)):
            pixels["colour"][c].append(plane)
    for r in read_table(spark, data_dir, "grey_images").where("not contains(shard, 't10k') and octet_length(pixels) = rows * cols").collect():
        pixels["grey"][0].append(np.frombuffer(r.pixels, np.uint8))
    got = {(r.dataset, r.channel): r for r in channel_statistics_table(spark, data_dir).collect()}
    assert got.keys() == {(name, c) for name, planes in pixels.items() for c, images in enumerate(planes) if images}
    for (name, c), row in got.items():
        values = np.concatenate(pixels[name][c]) / 255.0
        assert (row.images, row.pixels) == (len(pixels[name][c]), len(values))
        assert row["mean"] == pytest.approx(values.mean(), abs=1e-12) and row["std"] == pytest.approx(values.std(), abs=1e-12)
