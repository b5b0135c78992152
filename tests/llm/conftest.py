import pytest

from tests.llm.made_up import make_edge_case_documents


@pytest.fixture(params=["odd", "empty"])
def unusual(request: pytest.FixtureRequest) -> list[tuple]:
    """Parametrize over edge-case ``(doc_id, text)`` rows and empty input."""
    return make_edge_case_documents() if request.param == "odd" else []
