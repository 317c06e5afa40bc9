"""Process responses from a polled API that lists the crew aboard each spacecraft."""
