"""Streaming versions of the request-answering jobs."""

from boxcast.streaming.forecasts import forecast_request_stream, start_forecast_stream
from boxcast.streaming.form import current_form, start_form_stream

__all__ = ["current_form", "forecast_request_stream", "start_forecast_stream", "start_form_stream"]
