"""Load fitted artifacts from a job's output folder to apply them to new data without refitting."""

from pyspark.sql import SparkSession

from auscult.models.logistic import LogisticModel
from auscult.models.package import Calibrator, RiskBand
from auscult.operators.encoding import LabelEncoder
from auscult.operators.scaling import Scaler
from auscult.operators.strata import risk_bands
from auscult.sources.sinks import read_report
from auscult.sources.tables import read_table


def load_fill_values(spark: SparkSession, folder: str) -> dict[str, float | str | None]:
    """Load the medians and modes from ``impute_median_mode``, for :func:`~auscult.operators.imputation.fill_missing`."""
    return read_report(spark, f"{folder}/fill_values.json")["fills"]


def load_scaler(spark: SparkSession, folder: str) -> Scaler:
    """Load the scaler fitted by a scaling job."""
    return Scaler.from_dict(read_report(spark, f"{folder}/scaler.json"))


def load_label_encoder(spark: SparkSession, folder: str) -> LabelEncoder:
    """Load the label encoder fitted by ``label_encode_categories``."""
    return LabelEncoder.of(read_table(spark, folder, "labels"))


def load_logistic_model(spark: SparkSession, folder: str) -> LogisticModel:
    """Load the model fitted by ``fit_logistic_baseline``."""
    params = read_report(spark, f"{folder}/logistic.json")
    return LogisticModel(params["coefficients"], params["intercept"])


def load_calibrator(spark: SparkSession, folder: str) -> tuple[str, Calibrator]:
    """Load the name and calibrator of the model chosen by ``select_calibration``."""
    params = read_report(spark, f"{folder}/calibrator.json")
    return params["model_name"], Calibrator(
        *[params[field] for field in Calibrator._fields]
    )


def load_risk_bands(spark: SparkSession, folder: str) -> tuple[RiskBand, ...]:
    """Load the cutoffs and labels from ``fit_risk_strata``, for :func:`~auscult.operators.scoring.risk_group_of`."""
    return risk_bands(read_table(spark, folder, "risk_strata"))
