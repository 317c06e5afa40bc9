"""Models trained on sales data: segmentation, churn, lifetime value, recommendations, demand and discounts."""
