"""Forecasting: one recurrent model per series, fitted where the series lives.

Sequences are built by Spark windows (``features.make_sequences``); scalers
are fitted as aggregates (``scaling.standardize_fit``).  The series' sequences
and its feature rows are co-grouped by the series key and handed to one task
that trains the NumPy LSTM, back-tests it on the held-out sequences, rolls it
forward ``horizon`` weeks and returns forecast, back-test and model rows.  A
series holds about 52 rows a year, so a group stays small; many series train
in parallel, one per task.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from episcope.operators import groups as G
from episcope.operators.features import SEQUENCE_FEATURES
from episcope.operators.lstm import LstmRegressor

OUTPUT_FIELDS = [
    ("kind", T.StringType()), ("horizon", T.IntegerType()), ("week", T.IntegerType()),
    ("date", T.DateType()), ("actual", T.DoubleType()), ("predicted", T.DoubleType()),
    ("lower_ci", T.DoubleType()), ("upper_ci", T.DoubleType()), ("mae", T.DoubleType()),
    ("rmse", T.DoubleType()), ("mape", T.DoubleType()), ("n_test", T.LongType()),
    ("model", T.StringType()),
]


def scaler_table(params: DataFrame, keys: Sequence[str]) -> dict:
    """Collect (keys, column, mean, std) rows into {key tuple: {column: (mean, std)}}."""
    out: dict = {}
    for r in params.collect():
        out.setdefault(tuple(r[k] for k in keys), {})[r["column"]] = (r["mean"], r["std"])
    return out


def _standardize(values: np.ndarray, names: Sequence[str], scaler: dict) -> np.ndarray:
    mean = np.array([scaler[c][0] if c in scaler and scaler[c][0] is not None else 0.0
                     for c in names])
    std = np.array([scaler[c][1] if c in scaler and scaler[c][1] else 1.0 for c in names])
    z = (values - mean) / std
    return np.nan_to_num(z, nan=0.0)


def rollout_row(history: list[float], week: int, clim: dict, names: Sequence[str],
                value: float) -> list[float]:
    """Feature row of a future week built as in training, with climatology weather."""
    recent = np.array(history[-4:], dtype=float)
    row = {"roll4_mean": float(recent.mean()),
           "roll4_std": float(recent.std(ddof=1)) if len(recent) > 1 else 0.0,
           "woy_sin": math.sin(2 * math.pi * week / 52.0),
           "woy_cos": math.cos(2 * math.pi * week / 52.0),
           "confirmed": value}
    for k in (1, 2, 3, 4, 8, 12):
        row[f"lag_{k}"] = float(history[-k]) if len(history) >= k else float("nan")
    temp, rain = clim.get(week, (float("nan"), float("nan")))
    row["temp_mean"], row["rainfall_sum"] = temp, rain
    return [row.get(c, float("nan")) for c in names]


def _trainer(keys: Sequence[str], names: Sequence[str], scalers: dict, clim: dict,
             horizon: int, hidden: int, epochs: int, patience: int, batch: int, seed: int,
             target: str = "target"):
    def run(seq: pd.DataFrame, series: pd.DataFrame) -> pd.DataFrame:
        frame = seq if len(seq) else series
        if len(frame) == 0:
            return pd.DataFrame(columns=list(keys) + [n for n, _ in OUTPUT_FIELDS])
        key = tuple(frame[k].iloc[0] for k in keys)
        if "date" not in seq.columns:
            seq = pd.DataFrame(columns=list(keys) + ["date", "target", "split", "steps"])
        if "date" not in series.columns:
            series = pd.DataFrame(columns=list(keys) + ["date", "week", *names])
        scaler = scalers.get(key, {})
        t_mean, t_std = scaler.get(target, (0.0, 1.0))
        t_std = t_std or 1.0
        seq = seq.sort_values("date")
        X = (np.stack([np.stack(s) for s in seq["steps"]]).astype(float)
             if len(seq) else np.zeros((0, 12, len(names))))
        X = np.nan_to_num(_standardize(X, names, scaler), nan=0.0)
        y = (np.log1p(seq["target"].to_numpy(dtype=float)) - t_mean) / t_std
        split = seq["split"].to_numpy()
        tr, va, te = split == "train", split == "val", split == "test"
        model = LstmRegressor(len(names), hidden=hidden, seed=seed)
        if tr.any():
            model.fit(X[tr], y[tr], X[va], y[va], epochs=epochs, batch=batch, patience=patience)

        def invert(z):
            return np.maximum(np.expm1(z * t_std + t_mean), 0.0)

        actual = seq["target"].to_numpy(dtype=float)[te]
        pred = invert(model.predict(X[te])) if te.any() else np.zeros(0)
        err = pred - actual
        if len(err):
            mae, rmse = float(np.mean(np.abs(err))), float(np.sqrt(np.mean(err ** 2)))
            mape = float(100 * np.mean(np.abs(err) / np.maximum(actual, 1.0)))
            sigma = float(np.std(actual - pred))
        else:
            mae = rmse = mape = None
            sigma = 0.0
        rows = []
        for d, a, p in zip(seq["date"].to_numpy()[te], actual, pred):
            rows.append({"kind": "backtest", "date": d, "actual": float(a), "predicted": float(p)})
        if horizon > 0 and len(series):
            series = series.sort_values("date")
            window = [list(r) for r in series[list(names)].to_numpy(dtype=float)[-12:]]
            history = list(series["confirmed"].to_numpy(dtype=float))
            last_week = int(series["week"].iloc[-1])
            for h in range(1, horizon + 1):
                xw = _standardize(np.array(window, dtype=float)[None, :, :], names, scaler)
                yhat = float(invert(model.predict(xw))[0])
                week = (last_week + h - 1) % 52 + 1
                half = 1.96 * sigma * math.sqrt(h)
                rows.append({"kind": "forecast", "horizon": h, "week": week,
                             "predicted": round(yhat, 1), "lower_ci": round(max(0.0, yhat - half), 1),
                             "upper_ci": round(yhat + half, 1)})
                window = window[1:] + [rollout_row(history, week, clim, names, yhat)]
                history.append(yhat)
        rows.append({"kind": "model", "model": json.dumps({
            "features": list(names), "scaler": {c: list(v) for c, v in scaler.items()},
            "network": json.loads(model.to_json())})})
        out = pd.DataFrame(rows)
        for name, _ in OUTPUT_FIELDS:
            if name not in out:
                out[name] = None
        out["mae"], out["rmse"], out["mape"] = mae, rmse, mape
        out["n_test"] = int(te.sum())
        for k, v in zip(keys, key):
            out[k] = v
        out["horizon"] = out["horizon"].astype("Int32")
        out["week"] = out["week"].astype("Int32")
        return out[list(keys) + [n for n, _ in OUTPUT_FIELDS]]
    return run


def fit_forecasters(sequences: DataFrame, series: DataFrame, keys: Sequence[str],
                    names: Sequence[str], scalers: dict, climatology: dict | None = None,
                    horizon: int = 4, hidden: int = 64, epochs: int = 250, patience: int = 20,
                    batch: int = 16, seed: int = 42) -> DataFrame:
    """Train, back-test and roll out one forecaster per series key.

    Returns rows of kind 'forecast' (horizon, week, predicted and interval),
    'backtest' (date, actual, predicted) and 'model' (JSON parameters), each
    carrying the series' test MAE, RMSE and MAPE.
    """
    keys = list(keys)
    schema = T.StructType([sequences.schema[k] for k in keys] +
                          [T.StructField(n, t) for n, t in OUTPUT_FIELDS])
    fn = _trainer(keys, list(names), scalers, climatology or {}, horizon, hidden, epochs,
                  patience, batch, seed)
    cols = list(dict.fromkeys([*keys, "date", "week", *names, "confirmed"]))
    # One series per task: the slot column places each series in its own partition.
    slots, parts, n = G.group_slots(sequences, keys)
    left = G.spread_groups(sequences, keys, slots, parts, n)
    # Fresh column identities on the series side: both sides often derive from
    # the same scan, and the co-group must not confuse their columns.
    right = G.spread_groups(
        series.select(*[F.col(c).alias(f"r_{c}") for c in cols]), [f"r_{k}" for k in keys],
        slots.select(*[F.col(k).alias(f"r_{k}") for k in keys], F.col(G.SLOT).alias(G.SLOT)),
        parts, n)

    def run(seq: pd.DataFrame, ser: pd.DataFrame) -> pd.DataFrame:
        # A slot normally holds one series; with more series than partitions
        # it holds several, trained one after another.
        seq = seq.drop(columns=[G.SLOT])
        ser = ser.drop(columns=[G.SLOT]).rename(columns=lambda c: c[2:])
        seq_groups = dict(list(seq.groupby(keys, sort=False))) if len(seq) else {}
        ser_groups = dict(list(ser.groupby(keys, sort=False))) if len(ser) else {}
        outs = [fn(seq_groups.get(k, seq.iloc[0:0]), ser_groups.get(k, ser.iloc[0:0]))
                for k in dict.fromkeys([*seq_groups, *ser_groups])]
        if not outs:
            return pd.DataFrame(columns=[f.name for f in schema.fields])
        return pd.concat(outs, ignore_index=True)
    # Co-group on the slot alone so both sides keep their one-group-per-task
    # partitioning (co-partitioning needs every grouping key hashed).
    return left.groupBy(G.SLOT).cogroup(right.groupBy(G.SLOT)).applyInPandas(run, schema)


def predict_stored(sequences: DataFrame, models: DataFrame, keys: Sequence[str] = ("disease",)) -> DataFrame:
    """Single-step predictions of stored forecasters: keys, date, actual, predicted.

    ``models`` holds one row per series with the JSON parameters of
    :func:`fit_forecasters`; scaling and feature order are the stored ones.
    The steps of ``sequences`` carry the columns of ``SEQUENCE_FEATURES``.
    """
    keys = list(keys)
    schema = T.StructType([sequences.schema[k] for k in keys] + [
        T.StructField("date", T.DateType()), T.StructField("actual", T.DoubleType()),
        T.StructField("predicted", T.DoubleType())])

    def run(seq: pd.DataFrame, model: pd.DataFrame) -> pd.DataFrame:
        if not len(seq) or not len(model):
            return pd.DataFrame(columns=schema.names)
        saved = json.loads(model["model"].iloc[0])
        names, scaler = saved["features"], saved["scaler"]
        x = np.stack([np.stack(s) for s in seq["steps"]]).astype(float)
        x = x[:, :, [SEQUENCE_FEATURES.index(n) for n in names]]
        x = np.nan_to_num(_standardize(x, names, scaler), nan=0.0)
        mean, std = scaler.get("target", (0.0, 1.0))
        z = LstmRegressor.from_json(json.dumps(saved["network"])).predict(x)
        out = seq[[*keys, "date"]].copy()
        out["actual"] = seq["target"].astype(float)
        out["predicted"] = np.maximum(np.expm1(z * (std or 1.0) + mean), 0.0)
        return out
    return sequences.groupBy(*keys).cogroup(models.groupBy(*keys)).applyInPandas(run, schema)
