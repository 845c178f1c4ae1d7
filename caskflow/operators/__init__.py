"""DataFrame operators: cleaning, costing, marts, reports, sketches and analytics."""
