"""The retail model: dataset specs, Silver, Gold, reports, checks and jobs."""
