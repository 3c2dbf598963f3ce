"""The reports: each a short composition of operators over invoice lines."""
