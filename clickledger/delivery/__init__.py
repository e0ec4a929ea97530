"""Send requests to the ad platforms and persist both requests and replies."""
