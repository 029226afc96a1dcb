"""Whole-table jobs checked against plain NumPy re-computations.

Each test reads the same Parquet tables with pandas, recomputes the job's
result the slow, obvious way (explicit windows, Python dictionaries, one image
at a time) and compares it with the Spark job over every row.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from tensorweave.plans import categorical, images, models


def _table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(data_dir, f"{name}.parquet"))


def _valid_colour(data_dir: str) -> pd.DataFrame:
    rec = _table(data_dir, "colour_records")
    ok = rec["label"].between(0, 9) & (rec["pixels"].map(len) == 3072)
    return rec[ok].sort_values("record_id").reset_index(drop=True)


def _params(data_dir: str, model_id: str) -> dict:
    p = _table(data_dir, "model_params")
    p = p[p["model_id"] == model_id].drop_duplicates(["layer", "name", "idx"])
    return {(int(l), n): g.sort_values("idx")["value"].to_numpy(np.float64) for (l, n), g in p.groupby(["layer", "name"])}


def _conv_loops(x: np.ndarray, w: np.ndarray, b: np.ndarray, pad: int) -> np.ndarray:
    """Cross-correlation with zero padding, one output channel and kernel offset at a time."""
    c_in, h, wd = x.shape
    k = w.shape[-1]
    xp = np.zeros((c_in, h + 2 * pad, wd + 2 * pad))
    xp[:, pad : pad + h, pad : pad + wd] = x
    oh, ow = h + 2 * pad - k + 1, wd + 2 * pad - k + 1
    out = np.empty((w.shape[0], oh, ow))
    for o in range(w.shape[0]):
        acc = np.full((oh, ow), b[o])
        for i in range(c_in):
            for ky in range(k):
                for kx in range(k):
                    acc += w[o, i, ky, kx] * xp[i, ky : ky + oh, kx : kx + ow]
        out[o] = acc
    return out


def _pool(x: np.ndarray, k: int = 2) -> np.ndarray:
    c, h, w = x.shape
    out = np.full((c, h // k, w // k), -np.inf)
    for a in range(k):
        for b in range(k):
            out = np.maximum(out, x[:, a : (h // k) * k : k, b : (w // k) * k : k])
    return out


def _cnn_hidden(x: np.ndarray, p: dict) -> np.ndarray:
    """The supplied CNN up to its 64-value layer."""
    chans = [3, 32, 32, 64]
    for layer in range(3):
        w = p[(layer, "weight")].reshape(chans[layer + 1], chans[layer], 5, 5)
        x = _pool(_conv_loops(x, w, p[(layer, "bias")], 2))
    flat = x.reshape(-1)
    return p[(3, "weight")].reshape(64, 1024) @ flat + p[(3, "bias")]


@pytest.fixture(scope="module")
def cnn_loops(sf001):
    rec = _valid_colour(sf001)
    p = _params(sf001, "cnn-a")
    hidden = {}
    logits = {}
    for rid, px in zip(rec["record_id"], rec["pixels"]):
        x = np.frombuffer(px, dtype=np.uint8).reshape(3, 32, 32) / 255.0
        h = _cnn_hidden(x, p)
        hidden[int(rid)] = h
        logits[int(rid)] = p[(4, "weight")].reshape(10, 64) @ h + p[(4, "bias")]
    return hidden, logits


def test_cnn_score_matches_loops(spark, sf001, cnn_loops):
    _, want = cnn_loops
    got = {r["record_id"]: np.array(r["logits"]) for r in models.cnn_score_table(spark, sf001).collect()}
    assert set(got) == set(want)
    for rid, z in want.items():
        np.testing.assert_allclose(got[rid], z, rtol=1e-9, atol=1e-9)


def test_head_append_projects_the_logits(spark, sf001, cnn_loops):
    _, logits = cnn_loops
    w, b = models.appended_head(10)
    got = {r["record_id"]: np.array(r["out"]) for r in models.head_append_score_table(spark, sf001).collect()}
    assert set(got) == set(logits)
    for rid, z in logits.items():
        np.testing.assert_allclose(got[rid], w @ z + b, rtol=1e-9, atol=1e-9)


def test_head_replace_uses_the_returned_layer(spark, sf001, cnn_loops):
    hidden, _ = cnn_loops
    scores, head = models.head_replace_scores(spark, sf001)
    hp = head.toPandas()
    w = hp[hp["name"] == "weight"].sort_values("idx")["value"].to_numpy().reshape(10, 64)
    b = hp[hp["name"] == "bias"].sort_values("idx")["value"].to_numpy()
    assert np.all(np.abs(w) <= 0.125) and np.all(np.abs(b) <= 0.125)
    assert w.std() > 0.05
    got = {r["record_id"]: np.array(r["logits"]) for r in scores.collect()}
    assert set(got) == set(hidden)
    for rid, h in hidden.items():
        np.testing.assert_allclose(got[rid], w @ h + b, rtol=1e-9, atol=1e-9)


def test_softmax_score_matches_numpy(spark, sf001):
    img = _table(sf001, "grey_images")
    lab = _table(sf001, "grey_labels")
    joined = img.merge(lab[["shard", "idx", "label"]], on=["shard", "idx"], how="inner")
    p = _params(sf001, "soft-a")
    w, b = p[(0, "weight")].reshape(10, 784), p[(0, "bias")]
    got = {r["image_id"]: r for r in models.softmax_score_table(spark, sf001).collect()}
    assert set(got) == set(joined["image_id"])
    for iid, px, y in zip(joined["image_id"], joined["pixels"], joined["label"]):
        z = w @ (np.frombuffer(px, dtype=np.uint8) / 255.0) + b
        r = got[iid]
        np.testing.assert_allclose(r["logits"], z, rtol=1e-9, atol=1e-9)
        assert r["predicted"] == int(np.argmax(z))
        m = z.max()
        assert r["loss"] == pytest.approx(m + np.log(np.exp(z - m).sum()) - z[y], abs=1e-9)


def test_conv_pool_and_normalize_over_records(spark, sf001):
    rec = _valid_colour(sf001).head(12)
    p = _params(sf001, "cnn-a")
    w = p[(0, "weight")].reshape(32, 3, 5, 5)
    conv = {r["sample_id"]: r for r in images.conv_features_table(spark, sf001).collect()}
    pool = {r["sample_id"]: r for r in images.maxpool_features_table(spark, sf001).collect()}
    norm = {r["sample_id"]: r for r in images.channel_normalize_table(spark, sf001).collect()}
    for rid, px in zip(rec["record_id"], rec["pixels"]):
        x = np.frombuffer(px, dtype=np.uint8).reshape(3, 32, 32) / 255.0
        assert list(conv[rid]["shape"]) == [32, 32, 32]
        np.testing.assert_allclose(conv[rid]["values"], _conv_loops(x, w, p[(0, "bias")], 2).ravel(), atol=1e-9)
        assert list(pool[rid]["shape"]) == [3, 16, 16]
        np.testing.assert_allclose(pool[rid]["values"], _pool(x).ravel(), atol=0)
        np.testing.assert_allclose(norm[rid]["values"], ((x - 0.5) / 0.5).ravel(), atol=1e-12)


def test_image_log_bytes_are_clipped_floors(spark, sf001):
    rec = _valid_colour(sf001)
    got = {r["sample_id"]: r for r in images.image_log_table(spark, sf001).collect()}
    assert set(got) == set(rec["record_id"])
    for rid, px in zip(rec["record_id"], rec["pixels"]):
        chw = np.frombuffer(px, dtype=np.uint8).reshape(3, 32, 32) / 255.0
        want = np.floor(255.0 * np.clip(chw, 0, 1)).astype(np.uint8).transpose(1, 2, 0).tobytes()
        r = got[rid]
        assert (r["height"], r["width"], r["step"]) == (32, 32, 0)
        assert bytes(r["data"]) == want


def test_grey_images_as_features_and_in_the_log(spark, sf001):
    grey = _table(sf001, "grey_images").set_index("image_id")
    features = {r["sample_id"]: r["features"] for r in images.tensor_flatten_grey_table(spark, sf001).collect()}
    logged = {r["sample_id"]: r for r in images.image_log_grey_table(spark, sf001).collect()}
    assert set(features) == set(logged) == set(grey.index)
    for key, image in grey.iterrows():
        px = np.frombuffer(image["pixels"], dtype=np.uint8)
        np.testing.assert_allclose(features[key], px / 255.0, atol=1e-12)
        assert (logged[key]["height"], logged[key]["width"]) == (image["rows"], image["cols"])
        assert bytes(logged[key]["data"]) == np.repeat(np.floor(255.0 * (px / 255.0)).astype(np.uint8), 3).tobytes()


def test_folder_images_as_tensors_and_mirrored(spark, sf001):
    samples = {r["sample_id"]: r for r in images.valid_folder_images(spark, sf001).collect()}
    tensors = {r["sample_id"]: r for r in images.folder_image_tensors(spark, sf001).collect()}
    mirrored = {r["sample_id"]: r for r in models.map_samples_folder_table(spark, sf001).collect()}
    assert samples and set(tensors) == set(mirrored) == set(samples)
    for key, s in samples.items():
        hwc = np.frombuffer(bytes(s["data"]), dtype=np.uint8).reshape(s["height"], s["width"], 3)
        assert list(tensors[key]["shape"]) == [3, s["height"], s["width"]]
        np.testing.assert_allclose(tensors[key]["values"], hwc.transpose(2, 0, 1).ravel() / 255.0, atol=1e-12)
        assert mirrored[key]["label"] == s["label"] and bytes(mirrored[key]["data"]) == hwc[:, ::-1].tobytes()


def test_grid_sheets_place_tiles_by_position(spark, sf001):
    rec = _valid_colour(sf001)
    sheets = {r["step"]: r for r in images.image_grid_log_table(spark, sf001).collect()}
    n = len(rec)
    assert sorted(sheets) == list(range(-(-n // 64)))
    for step, r in sheets.items():
        batch = rec.iloc[step * 64 : (step + 1) * 64]
        rows = -(-len(batch) // 8)
        assert (r["height"], r["width"]) == (32 * rows, 256)
        sheet = np.frombuffer(bytes(r["data"]), dtype=np.uint8).reshape(32 * rows, 256, 3)
        for pos, px in enumerate(batch["pixels"]):
            tile = np.frombuffer(px, dtype=np.uint8).reshape(3, 32, 32).transpose(1, 2, 0)
            ty, tx = divmod(pos, 8)
            assert np.array_equal(sheet[ty * 32 : ty * 32 + 32, tx * 32 : tx * 32 + 32], tile)
        for spare in range(len(batch), rows * 8):
            ty, tx = divmod(spare, 8)
            assert not sheet[ty * 32 : ty * 32 + 32, tx * 32 : tx * 32 + 32].any()


def test_token_embedding_lookup_matches_dictionaries(spark, sf001):
    vocab = {r["token"]: r["token_id"] for r in categorical.vocab_fit_table(spark, sf001).collect() if r["token_id"] > 0}
    vectors = {r["token_id"]: list(r["vector"]) for r in categorical.embedding_init_table(spark, sf001).collect()}
    want = {}
    for sid, toks in zip(*[_table(sf001, "token_rows")[c] for c in ("sample_id", "tokens")]):
        if toks is None:
            continue
        for pos, t in enumerate(toks):
            tid = vocab.get(t, 0) if t is not None else 0
            want[(int(sid), pos)] = (tid, vectors[tid])
    got = {(r["sample_id"], r["pos"]): (r["token_id"], list(r["vector"])) for r in categorical.token_embedding_lookup_table(spark, sf001).collect()}
    assert got == want


def test_pad_and_crop_match_numpy(spark, sf001):
    samples = {r["sample_id"]: r for r in images.valid_folder_images(spark, sf001).collect()}
    padded = {r["sample_id"]: r for r in images.image_pad_edge_table(spark, sf001).collect()}
    crops = {r["sample_id"]: r for r in images.image_random_crop_table(spark, sf001).collect()}
    assert set(padded) == set(samples) == set(crops)
    for sid, s in samples.items():
        img = np.frombuffer(bytes(s["data"]), dtype=np.uint8).reshape(s["height"], s["width"], 3)
        dh, dw = max(0, 200 - s["height"]), max(0, 200 - s["width"])
        want = np.pad(img, ((dh, dh), (dw, dw), (0, 0)), mode="edge")
        p = padded[sid]
        assert (p["height"], p["width"]) == want.shape[:2]
        assert bytes(p["data"]) == want.tobytes()
        c = crops[sid]
        top, left = c["top"], c["left"]
        assert 0 <= top <= want.shape[0] - 200 and 0 <= left <= want.shape[1] - 200
        assert (c["height"], c["width"]) == (200, 200)
        assert bytes(c["data"]) == want[top : top + 200, left : left + 200].tobytes()


def test_augment_log_is_pad_crop_normalize_per_image(spark, sf001):
    from tensorweave.functions import kernels
    from tensorweave.session import new_work_dir

    samples = {r["file_id"]: r for r in images.image_folder_ingest_job(spark, sf001).collect()}
    log_dir = new_work_dir(spark, "test-augment-log")
    got = images.image_augment_log_table(spark, sf001, log_path=log_dir).collect()
    assert sorted(r["file_id"] for r in got) == sorted(samples)
    for r in got:
        s = samples[r["file_id"]]
        img = np.frombuffer(bytes(s["data"]), dtype=np.uint8).reshape(s["height"], s["width"], 3)
        padded = kernels.pad_edge(img, 200, 200)
        assert 0 <= r["top"] <= padded.shape[0] - 200 and 0 <= r["left"] <= padded.shape[1] - 200
        window = padded[r["top"] : r["top"] + 200, r["left"] : r["left"] + 200]
        v = (window.transpose(2, 0, 1).astype(np.float64) / 255.0 - 0.5) / 0.5
        assert bytes(r["data"]) == np.floor(255.0 * np.clip(v, 0.0, 1.0)).astype(np.uint8).tobytes()
        assert (r["run"], r["tag"], r["step"]) == ("images", "crop", s["sample_id"])
    # the same seed gives the same offsets; a rerun into the same log adds nothing
    again = images.image_augment_log_table(spark, sf001, log_path=log_dir).collect()
    assert sorted((r["file_id"], r["top"], r["left"]) for r in again) == sorted((r["file_id"], r["top"], r["left"]) for r in got)
    assert spark.read.parquet(log_dir).count() == len(got)


def _keyed_hash32(*parts) -> int:
    import hashlib

    return int(hashlib.md5(":".join(str(p) for p in parts).encode()).hexdigest()[:8], 16)


def _triangle_weights(n_in: int, n_out: int) -> np.ndarray:
    """Resize weights written out one output at a time: a triangle of half-width
    max(s, 1) centred at (i + 0.5) s, renormalized over the pixels it covers."""
    s = n_in / n_out
    half = max(s, 1.0)
    out = np.zeros((n_out, n_in))
    for i in range(n_out):
        c = (i + 0.5) * s
        for j in range(n_in):
            t = 1.0 - abs((j + 0.5 - c) / half)
            if t > 0:
                out[i, j] = t
        out[i] /= out[i].sum()
    return out


def test_resize_of_every_folder_image_within_one(spark, sf0001):
    samples = {r["sample_id"]: r for r in images.image_folder_ingest_job(spark, sf0001).collect()}
    got = {r["sample_id"]: r for r in images.image_resize_table(spark, sf0001, 40, 30).collect()}
    assert got.keys() == samples.keys()
    for sid, r in got.items():
        s = samples[sid]
        img = np.frombuffer(bytes(s["data"]), dtype=np.uint8).reshape(s["height"], s["width"], 3).astype(np.float64)
        wide = np.clip(np.floor(np.einsum("ow,hwc->hoc", _triangle_weights(s["width"], 30), img) + 0.5), 0, 255)
        want = np.clip(np.floor(np.einsum("oh,hwc->owc", _triangle_weights(s["height"], 40), wide) + 0.5), 0, 255)
        out = np.frombuffer(bytes(r["data"]), dtype=np.uint8).reshape(40, 30, 3).astype(np.int64)
        assert (r["height"], r["width"]) == (40, 30)
        assert np.abs(out - want.astype(np.int64)).max() <= 1


def test_map_samples_mirrors_features_and_keeps_labels(spark, sf001):
    rec = _valid_colour(sf001)
    got = {r["record_id"]: r for r in models.map_samples_table(spark, sf001).collect()}
    assert set(got) == set(rec["record_id"])
    for rid, label, px in zip(rec["record_id"], rec["label"], rec["pixels"]):
        planes = np.frombuffer(px, dtype=np.uint8).reshape(3, 32, 32)
        assert got[rid]["label"] == label
        assert bytes(got[rid]["pixels"]) == np.ascontiguousarray(planes[:, :, ::-1]).tobytes()
        # mirroring twice gives the record back
        assert np.array_equal(np.frombuffer(bytes(got[rid]["pixels"]), dtype=np.uint8).reshape(3, 32, 32)[:, :, ::-1], planes)


def test_regroup_by_single_channels(spark, sf001):
    rec = _valid_colour(sf001)
    got = {(r["sample_id"], r["part"]): r for r in images.tensor_regroup_table(spark, sf001, k=1).collect()}
    assert len(got) == 3 * len(rec)
    for rank, (rid, px) in enumerate(zip(rec["record_id"], rec["pixels"])):
        planes = np.frombuffer(px, dtype=np.uint8).reshape(3, 32, 32) / 255.0
        for part in range(3):
            r = got[(rid, part)]
            assert r["new_id"] == 3 * rank + part and list(r["shape"]) == [1, 32, 32]
            np.testing.assert_allclose(r["values"], planes[part].ravel(), atol=1e-12)
