"""Validation of JSON documents at table scale, as native expressions with no shuffle."""
