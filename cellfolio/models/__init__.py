"""Models for customer satisfaction, usage segmentation and cell load forecasting."""
