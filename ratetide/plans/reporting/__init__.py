"""Views, exports and history for the daily top-ten report."""
