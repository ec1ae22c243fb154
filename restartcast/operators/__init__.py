"""DataFrame -> DataFrame steps of the feature job and its audits."""
