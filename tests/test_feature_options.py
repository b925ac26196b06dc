"""Advanced and product-level feature tables against direct pandas computations."""

import numpy as np
import pandas as pd
import pytest

from shelfcast.plans import feature_jobs


def expected_advanced(rows: pd.DataFrame, keys) -> pd.DataFrame:
    x = rows["sales"].groupby(keys)
    step = rows["sales"] - x.shift(1)
    out = pd.DataFrame({f"sales_ewm_{s}": x.transform(lambda v: v.ewm(span=s, adjust=False).mean()) for s in (7, 14)})
    out["trend"] = x.cumcount()
    out["sales_velocity"] = step
    out["sales_acceleration"] = step - step.groupby(keys).shift(1)
    for n in (7, 30):
        out[f"sales_ratio_to_{n}d"] = rows["sales"] / (x.transform(lambda v: v.rolling(n, min_periods=1).mean()) + 1)
    return out


@pytest.mark.parametrize("job,grouped", [(feature_jobs.advanced_feature_table, True), (feature_jobs.ungrouped_advanced_feature_table, False),
                                         (lambda spark, root: feature_jobs.ungrouped_advanced_feature_table(spark, root, block_rows=700), False)],
                         ids=["per store", "whole table", "small blocks"])
def test_advanced_features(spark, root_small, job, grouped):
    rows = job(spark, root_small).toPandas().sort_values(["store_id", "date"]).reset_index(drop=True)
    want = expected_advanced(rows, rows["store_id"] if grouped else np.zeros(len(rows)))
    for column in want:
        np.testing.assert_allclose(rows[column].astype(float), want[column].astype(float), rtol=1e-7, atol=1e-6, err_msg=column)
    assert (rows["trend_squared"] == rows["trend"] ** 2).all()
    weekend = pd.to_datetime(rows["date"]).dt.weekday >= 5
    np.testing.assert_allclose(rows["promotion_weekend"], rows["has_promotion"] * weekend)


def test_product_features_follow_their_options(spark, root_odd):
    rows = feature_jobs.product_feature_table(spark, root_odd).toPandas()
    keys = ["category", "store_id", "product_id"]
    rows = rows.sort_values([*keys, "date"]).reset_index(drop=True)
    units = rows.groupby(keys)["quantity_sold"]
    for k in (1, 7, 28):
        lag = units.shift(k)
        filled = lag.groupby([rows[c] for c in keys]).transform(lambda v: v.ffill().bfill())
        np.testing.assert_allclose(rows[f"quantity_sold_lag_{k}"].astype(float), filled)
    for n in (7, 28):
        for f in ("mean", "max"):
            np.testing.assert_allclose(rows[f"quantity_sold_rolling_{n}_{f}"], units.transform(lambda v: getattr(v.rolling(n, min_periods=1), f)()))
    assert (rows["category_store_id_interaction"] == rows["category"] + "_" + rows["store_id"]).all()
    assert rows["discount_percent"].notna().all()
    assert list(rows.columns[-8:]) == ["quantity_sold_rolling_28_max", "month_sin", "month_cos", "day_sin", "day_cos", "dayofweek_sin", "dayofweek_cos", "category_store_id_interaction"]
