"""Customer segmentation by order history, scalable to any catalogue size."""
