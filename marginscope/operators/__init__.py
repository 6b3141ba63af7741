"""The analyses, as functions from a Tables bundle to a lazy DataFrame."""
