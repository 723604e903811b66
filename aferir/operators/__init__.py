"""DataFrame -> DataFrame operators. None of them collects data rows to the driver."""
