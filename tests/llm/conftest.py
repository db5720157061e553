from tests.conftest import sf01, spark  # the same session and folder as the other tests
