"""Extract social media posts from stored search result pages for brand and sales analysis."""
