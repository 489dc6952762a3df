"""Models trained on inspection data: risk, forecasting, imputation, segmentation and topics."""
