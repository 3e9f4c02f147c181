"""DataFrame -> DataFrame operators: incidents, marts, dashboard metrics, quality, feed, fleet and classification."""
