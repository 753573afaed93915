"""Statistical and predictive models fitted on the history tables."""
