"""DataFrame-to-DataFrame operators of the fuel-sales pipeline and its reports."""
