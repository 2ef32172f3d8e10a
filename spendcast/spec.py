"""Column roles of the purchase tables.

A ``FeatureSpec`` names which columns are categorical features, which are
numeric features, which one is the label and which ids may be carried through
scoring. Operators take a spec instead of hard-coding names, so they work on
any flat table with the same roles.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class FeatureSpec:
    categorical: tuple[str, ...]
    numeric: tuple[str, ...]
    label: str
    ids: tuple[str, ...] = field(default_factory=tuple)
    key: str | None = None

    @property
    def features(self) -> tuple[str, ...]:
        return self.categorical + self.numeric

    @property
    def training_columns(self) -> tuple[str, ...]:
        return self.features + (self.label,)


# The purchase tables: four shopper/product categories, five numeric codes
# (read as numbers, not categories), the spend label and two optional ids.
PURCHASES = FeatureSpec(
    categorical=("Gender", "Age", "City_Category", "Stay_In_Current_City_Years"),
    numeric=(
        "Occupation",
        "Marital_Status",
        "Product_Category_1",
        "Product_Category_2",
        "Product_Category_3",
    ),
    label="Purchase",
    ids=("User_ID", "Product_ID"),
    key="line_id",
)

DEFAULT_EXPERIMENT = "/Teams/retail/spend-regression"
DEFAULT_MODEL_NAME = "retail.models.spend_regressor"
DEFAULT_PRED_TABLE = "retail_ml.scoring.spend_predictions"
DEFAULT_TEST_TABLE = "retail_ml.inputs.purchase_score"
DEFAULT_TRAIN_TABLE = "retail_ml.inputs.purchase_train"
